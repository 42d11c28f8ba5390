"""Exact duplicates by recipes of content-defined chunks.

White space is removed, and each text is cut where its own bytes say so, which gives equal texts
equal chunks.  Chunks travel as a 64-bit name and a SHA-256 digest, never as text.  A dictionary
gives every distinct chunk a verified identifier: its name, and a number that tells apart chunks
whose names clash.  Documents are equal when their ordered lists of identifiers are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxstat.llm.storage import saved
from rxstat.llm.words import SPACE, mix, slices, utf8

WINDOW = 8
MASK = np.uint64(0xFFF)
MOST = 16_384
RECIPES = "doc_id long, n_chars long, text_sha256 string, names array<long>, digests array<binary>"
_NAMES = ["doc_id", "n_chars", "text_sha256", "names", "digests"]
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.binary())]
_GEAR = mix(np.arange(1, 257, dtype=np.uint64))


def cut_points(data: np.ndarray) -> list[int]:
    """Ends of the chunks: where a hash of the last bytes has 12 zero bits, 16 KiB apart at most."""
    if len(data) == 0:
        return [0]
    rolling = np.zeros(len(data), np.uint64)
    gear = _GEAR[data]
    for back in range(min(WINDOW, len(data))):
        rolling[back:] += gear[:len(data) - back] << np.uint64(back * 7)
    ends = np.append(np.flatnonzero((mix(rolling) & MASK) == 0) + 1, len(data))
    cuts, last = [], 0
    for end in np.unique(ends).tolist():
        cuts += range(last + MOST, end, MOST)
        cuts.append(end)
        last = end
    return cuts


def _chunks(text: np.ndarray) -> Iterator[bytes]:
    start = 0
    for end in cut_points(text):
        yield text[start:end].tobytes()
        start = end


def _normalised(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int]]:
    """Each text's bytes without white space, and its code points with it."""
    data, bounds = utf8(part["text"])
    for start, end in zip(bounds[:-1], bounds[1:]):
        text = data[start:end]
        yield text[~SPACE[text]], int(np.count_nonzero((text & 0xC0) != 0x80))


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            for doc_id, (text, n_chars) in zip(part["doc_id"].to_pylist(), _normalised(part)):
                digests = [hashlib.sha256(c).digest() for c in _chunks(text)]
                whole = digests[0] if len(digests) == 1 else hashlib.sha256(text.tobytes()).digest()
                rows.append((doc_id, n_chars, whole.hex(),
                             [int.from_bytes(d[:8], "little", signed=True) for d in digests],
                             digests))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES)], _NAMES)


def chunk_identifiers(chunks: DataFrame) -> DataFrame:
    """The dictionary: ``name``, ``digest`` and ``edition``, which is 1 unless names clash."""
    clash = Window.partitionBy("name").orderBy("digest")
    return chunks.select("name", "digest").distinct().withColumn("edition", F.row_number().over(clash))


def find_copies(docs: DataFrame) -> DataFrame:
    """Per document: its group of equal texts and the one document of the group that stays.

    Texts are equal when they are the same after deleting all ASCII white space; null counts as
    empty, and all empty texts are equal.  The document with the most code points stays, then the
    one with the smallest id (rows without an id come last), then any one of fully repeated rows.
    Returns doc_id, keep_id, group_size, kept and text_sha256, the digest of the text compared.
    """
    recipes = saved(docs.select("doc_id", "text").mapInArrow(_recipes, RECIPES)
                    .withColumn("row", F.monotonically_increasing_id()), "chunk-recipes")
    chunks = (recipes.select("row", F.posexplode(F.arrays_zip("names", "digests")).alias("at", "chunk"))
              .select("row", "at", F.col("chunk.names").alias("name"), F.col("chunk.digests").alias("digest")))
    lists = (chunks.join(chunk_identifiers(chunks), ["name", "digest"])
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "name", "edition"))).alias("recipe")))
    rows = saved(recipes.select("row", "doc_id", "n_chars", "text_sha256").join(lists, "row"), "chunk-lists")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = rows.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
