"""From raw documents to a sharded training corpus.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the other tables, and returns what is
left of the documents with their columns; the last one adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstat.llm import decontamination, language_id, mixing, near_dedup, sharding
from rxstat.llm.storage import only, saved, text_hash, without

SHARDS = 8


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in none of the known languages, and those without letters."""
    model = language_id.train(docs.selectExpr("text", "lang AS language"))
    found = language_id.identify(language_id.document_records(docs), model)
    rejected = found.where(found.language == language_id.UNKNOWN)
    return without(docs, rejected.withColumnRenamed("id", "doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    found = saved(near_dedup.find_near_copies(docs, size=5, percent=80), "near-copies")
    left = without(docs, found.where("not kept"))
    repeated = found.where("kept").groupBy("doc_id", "text_hash").count().where("count > 1")
    if repeated.isEmpty():
        return left
    return without(left, repeated).union(only(left, repeated).dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without(docs, decontamination.find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep good text, and poor and toxic text up to its target weight."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    # The documents stay beside their scores, so dropping some of them takes no join.
    rows = docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    scored = mixing.domain_probabilities(rows, labels, keep=("document",))
    return mixing.fit_rates(saved(scored, "domains")).where(mixing.taken()).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the virtual slot and the shard of each document; shards have near-equal bytes."""
    records = docs.drop("shard").withColumn("virtual_slot", sharding.virtual_slot())
    sizes = sharding.slot_sizes(records.select("virtual_slot", sharding.record_size().alias("size")))
    return sharding.place(records, sharding.assign_slots(spark, sizes, SHARDS))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing to target weights", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``, each written before the next one starts."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
