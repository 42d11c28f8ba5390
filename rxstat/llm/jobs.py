"""Corpus jobs over the Parquet tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstat.llm import (decontamination, exact_dedup, language_id, language_model, licenses, line_dedup,
                        mixing, near_dedup, ngram_join, secrets, sharding, source_audit)
from rxstat.llm.storage import saved
from rxstat.session import new_run_dir

SHARDS = 8


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, numbered within each shard.

    The slot map is stored below the shared folder, where later runs can load it and add versions.
    """
    docs = _table(spark, root, "documents")
    records = docs.select("doc_id", sharding.record_size().alias("size"),
                          F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                          sharding.virtual_slot().alias("virtual_slot"))
    maps = new_run_dir(spark, "slot-map")
    sharding.store_map(sharding.assign_slots(spark, sharding.slot_sizes(records), SHARDS), maps)
    slot_map = sharding.load_map(spark, maps)
    return sharding.number_within_shards(records, slot_map, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that an earlier document holds."""
    kept = line_dedup.drop_repeated_lines(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dedup.find_near_copies(_table(spark, root, "documents"), size=3, percent=85).drop("text_hash")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word n-grams."""
    found = ngram_join.join_similar(_table(spark, root, "documents"), size=5, percent=80)
    return found.select("doc_id", "n_shingles", "component_id")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal up to white space, and the one of each that stays."""
    return exact_dedup.find_copies(_table(spark, root, "documents"))


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts of the three basic kinds, and the spans of all kinds."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    base = [r.kind for r in secrets.BASE]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = secrets.spans_text(F.filter("spans", lambda s: s["kind"].isin(base)))
    return found.select("doc_id", *map(count, base), F.sha2(basic, 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def licences_found(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licenses.find_licences(_table(spark, root, "documents"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """How probable each text is to a model of nine tenths of the documents."""
    docs = _table(spark, root, "documents")
    model = language_model.train(docs.where(~language_model.held_out()))
    return language_model.score(docs, model).select(
        "doc_id", language_model.held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.sums["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the similarity."""
    return decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark")).drop("text_hash")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each web page, learnt from the documents of known language."""
    labelled = _table(spark, root, "documents").select("text", F.col("lang").alias("language"))
    pages = language_id.page_records(_table(spark, root, "pages"))
    return language_id.identify(pages, language_id.train(labelled)).select(
        F.col("id").alias("page_id"), "language", "probability")


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probabilities per domain and its rate in a corpus of the target weights."""
    scored = saved(mixing.domain_probabilities(_table(spark, root, "documents"), _table(spark, root, "labels")), "domains")
    chances = [F.col("domains")[i].alias(f"p_{d}") for i, d in enumerate(mixing.DOMAINS)]
    return mixing.fit_rates(scored).select("doc_id", "n_tokens", *chances, "rate", mixing.taken().alias("taken"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """What sets the wording of each source apart from the other sources and from its language."""
    return source_audit.audit_sources(_table(spark, root, "documents"))
