"""Intermediate tables in the cluster's shared folder, and rows of documents told apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstat.session import new_run_dir

#: Bits of the filter that spares most texts a shuffle; it takes 2 MB however long the list is.
FILTER_BITS = 1 << 24


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running, not the steps
    before.  Steps that use the table several times also read the same rows each time.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_hash() -> Column:
    """With the document id, tells rows apart: ids may be missing or repeated."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` and ``text_hash`` are not among ``dropped``."""
    listed = _listed(dropped)
    maybe = _screened(docs, listed)
    rest = maybe.where("_maybe").join(listed, _same_row(maybe, listed), "left_anti")
    return maybe.where("not _maybe").union(rest).drop("_maybe")


def only(docs: DataFrame, chosen: DataFrame, *extra: str) -> DataFrame:
    """The documents whose ``doc_id`` and ``text_hash`` are among ``chosen``.

    With names of columns of ``chosen`` in ``extra``, these are added to the documents.
    """
    listed = _listed(chosen, *extra)
    maybe = _screened(docs, listed).where("_maybe")
    found = maybe.join(listed, _same_row(maybe, listed), "inner" if extra else "left_semi")
    return found.drop("_maybe", "_listed_id", "_listed_hash")


def _listed(rows: DataFrame, *extra: str) -> DataFrame:
    # Once written, a short list has a known size, and Spark broadcasts it instead of moving texts.
    return saved(rows.select(F.col("doc_id").alias("_listed_id"), F.col("text_hash").alias("_listed_hash"), *extra)
                 .distinct(), "ids")


def _same_row(docs: DataFrame, listed: DataFrame) -> Column:
    texts = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs["doc_id"].eqNullSafe(listed["_listed_id"]) & (texts == listed["_listed_hash"])


def _slot(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS)) + 1


def _screen(rows: DataFrame, slot: Column, listed: DataFrame, listed_slot: Column) -> DataFrame:
    """Add ``_maybe``: false for rows whose slot no listed row has.

    The more rows are listed, the more others pass; far beyond ten million rows, all do.
    """
    marks = listed.select(listed_slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_mark_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_marks"))
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_marks", (position / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    bit = F.pmod(F.floor(byte / F.pow(F.lit(2), position % 8)), F.lit(2)) == 1
    met = rows.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("_mark_bucket"), "left")
    return met.select(*(rows[c] for c in rows.columns), F.coalesce(bit, F.lit(False)).alias("_maybe"))


def _screened(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``_maybe``: false for documents that are certainly not listed.

    Only the others have to meet the list, so their texts alone are shuffled.
    """
    own = _slot(docs["doc_id"], F.xxhash64(F.coalesce(docs["text"], F.lit(""))))
    return _screen(docs, own, listed, _slot(F.col("_listed_id"), F.col("_listed_hash")))


def likely(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows whose ``node`` is among ``nodes``, and few others; a join after it then moves little."""
    return _screen(rows, _slot(rows["node"]), nodes, _slot(F.col("node"))).where("_maybe").drop("_maybe")
