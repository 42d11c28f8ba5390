"""Removal of lines that an earlier document already holds.

Line hashes are range-partitioned and sorted by hash, document and position.  Streaming over a
partition then meets the first holder of each line before all others.  The outcome is one small
compressed bitmap per document that says which lines stay; texts are touched again only when the
bitmaps are applied.

The range boundaries include document and position, so a line that a third of all documents share
is spread over many partitions.  A run of equal lines that began in an earlier partition takes its
first holder from there; this needs one row per partition, not one per line.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstat.llm.storage import saved, text_hash
from rxstat.llm.words import slices
from rxstat.session import checkpointed

NO_ID = np.iinfo(np.int64).max


def line_key(line: Column) -> Column:
    """The line as it is compared: stripped of ASCII white space, with A-Z lower-cased."""
    stripped = F.btrim(line, F.lit("\t\n\x0b\f\r "))
    return F.translate(stripped, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def hashed_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row per line long enough to compare: its 128-bit hash, document and position."""
    lines = docs.select(
        F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id"), text_hash().alias("text_hash"),
        F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("position", "line"))
    lines = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
    return lines.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                        "doc_id", "text_hash", "position")


def _holders(batch: pa.RecordBatch, held: tuple | None) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Each row's document and the first document of its run; ``held`` is the run so far."""
    h1, h2, doc = (batch.column(c).to_numpy() for c in ("h1", "h2", "doc_id"))
    new = np.ones(len(h1), bool)
    new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
    holder = doc[np.maximum.accumulate(np.where(new, np.arange(len(h1)), 0))]
    if held and held[:2] == (h1[0], h2[0]):
        first_run = len(h1) if new[1:].sum() == 0 else int(np.argmax(new[1:])) + 1
        holder[:first_run] = held[2]
    return doc, holder, (h1[-1], h2[-1], holder[-1])


def _edge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last line of a partition, and the last one's first holder in it."""
    first = held = part = None
    for batch in batches:
        if batch.num_rows:
            if first is None:
                first, part = (batch["h1"][0].as_py(), batch["h2"][0].as_py()), batch["part"][0].as_py()
            _, _, held = _holders(batch, held)
    if first:
        row = dict(zip(("part", "f1", "f2", "l1", "l2", "holder"), (part, *first, *map(int, held))))
        yield pa.RecordBatch.from_pylist([row])


def _later_copies(carried: dict[int, tuple]) -> Callable:
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                held = held or carried.get(batch["part"][0].as_py())
                doc, holder, held = _holders(batch, held)
                yield batch.select(["doc_id", "text_hash", "position"]).filter(pa.array(doc != holder))
    return stream


def repeated_lines(lines: DataFrame) -> DataFrame:
    """The lines that a document with a smaller id holds too: doc_id, text_hash, position."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["h1", "h2", "doc_id", "text_hash", "position"]
    # Range partitioning reads its input twice; the texts are split and hashed only once.
    lines = saved(lines, "line-hashes")
    ordered = checkpointed(lines.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                           .withColumn("part", F.spark_partition_id()))
    edges = ordered.mapInArrow(_edge, "part long, f1 long, f2 long, l1 long, l2 long, holder long")
    carried, held = {}, None
    for edge in sorted(edges.collect()):
        if held and held[:2] == (edge.f1, edge.f2):
            carried[edge.part] = held
        if not (edge.part in carried and (edge.l1, edge.l2) == held[:2]):
            held = (edge.l1, edge.l2, edge.holder)
    return ordered.mapInArrow(_later_copies(carried), "doc_id long, text_hash long, position int")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for positions in batch["positions"]:
            at = positions.values.to_numpy()
            keep = np.ones((at.max() // 8 + 1) * 8, bool)
            keep[at] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(packed, pa.binary())],
            ["doc_id", "text_hash", "keep_bits"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Compressed bitmaps of the lines to keep, for documents that lose any.

    A line is lost if it has at least ``min_chars`` characters after stripping and a document with
    a smaller id holds it as well, whatever the case of A-Z.  Repeats within the first document
    stay.  Lines past the end of a bitmap stay.  Rows without an id count as one last document.
    """
    dropped = repeated_lines(hashed_lines(docs, min_chars))
    return (dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("positions"))
            .mapInArrow(_pack, "doc_id long, text_hash long, keep_bits binary"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            kept, n_lines, n_dropped = [], [], []
            for text, bits in zip(part["text"], part["keep_bits"]):
                lines = (text.as_py() or "").split("\n")
                n_lines.append(len(lines))
                if bits.is_valid:
                    keep = np.unpackbits(np.frombuffer(zlib.decompress(bits.as_py()), np.uint8))
                    lines = [x for x, k in zip(lines, keep) if k] + lines[len(keep):]
                n_dropped.append(n_lines[-1] - len(lines))
                kept.append("\n".join(lines))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
                 pa.array(n_dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every document's remaining text, with its number of lines before and of dropped lines.

    Null and empty texts have one empty line.
    """
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(int(NO_ID))).alias("id"),
                       text_hash().alias("text_hash"))
    joined = rows.join(bitmaps.withColumnRenamed("doc_id", "id").hint("shuffle_hash"),
                       ["id", "text_hash"], "left")
    return joined.select("doc_id", "text", "keep_bits").mapInArrow(
        _apply, "doc_id long, text string, n_lines long, n_dropped long")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Drop each line, in all documents but the first that holds it; see :func:`keep_bitmaps`."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_chars))
