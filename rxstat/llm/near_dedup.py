"""Near-duplicate documents by MinHash banding, full verification and connected components.

Minima of many universal hash functions over a text's set of word shingles are cut into bands.
Texts that agree on a band share a bucket; :mod:`rxstat.llm.bucket_links` compares a bucket's members
by their minima, then on the full sets, and joins the confirmed links into components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxstat.llm.bucket_links import Probe, classes_of, grouped, shared_buckets
from rxstat.llm.storage import saved, text_hash
from rxstat.llm.words import mix, shingle_hashes, slices, word_hashes

MISS = 1e-5
DIGESTS = "doc_id long, text_hash long, n_shingles long, key1 long, key2 long, bands array<long>"


def banding(threshold: float) -> tuple[int, int]:
    """Bands and rows per band that miss a pair at the threshold once in 100,000 times."""
    rows = max(1, int(1 / (1 - threshold) + 1e-9)) if threshold < 1 else 16
    if threshold >= 1:
        return 1, rows
    return math.ceil(math.log(MISS) / math.log(1 - threshold**rows)), rows


def _coefficients(count: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.Generator(np.random.PCG64(7919)).integers(0, 2**64, (2, count), dtype=np.uint64)
    return draw[0] | np.uint64(1), draw[1]


def minima(shingles: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of ``count`` universal hash functions over each set, one row per set."""
    factors, terms = _coefficients(count)
    out = np.full((len(bounds) - 1, count), 0xFFFFFFFF, np.uint32)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    starts = bounds[:-1][full]
    at = 0
    while at < len(full):
        # Sets of about 32,000 shingles at a time stay in the processor's cache.
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + 32_768)))
        stop = starts[end] if end < len(full) else bounds[-1]
        part, begin = shingles[starts[at]:stop], starts[at:end] - starts[at]
        values = np.empty_like(part)
        for k in range(count):
            np.multiply(part, factors[k], out=values)
            np.add(values, terms[k], out=values)
            out[full[at:end], k] = np.minimum.reduceat(values, begin) >> np.uint64(32)
        at = end
    return out


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of every text, and where those of each text start."""
    shingles, bounds = shingle_hashes(*word_hashes(texts), size)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    counts = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else shingles), np.concatenate([[0], np.cumsum(counts)])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64())


def set_names(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 128-bit name of each set."""
    ends = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(
        np.stack([mix(shingles), mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))], 1), axis=0)])
    sums = ends[bounds[1:]] - ends[bounds[:-1]]
    return np.ascontiguousarray(sums[:, 0]), np.ascontiguousarray(sums[:, 1])


def _digest(size: int, bands: int, rows: int) -> Callable:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = distinct_shingles(part["text"], size)
                key1, key2 = set_names(shingles, bounds)
                least = minima(shingles, bounds, bands * rows).reshape(-1, bands, rows)
                names = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), least.shape[:2])
                for row in range(rows):
                    names = mix(names * np.uint64(0x9E3779B97F4A7C15) + least[:, :, row])
                flat = _signed(np.ascontiguousarray(names).ravel())
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(part.num_rows + 1) * bands, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(np.diff(bounds), pa.int64()),
                     _signed(key1), _signed(key2), lists],
                    ["doc_id", "text_hash", "n_shingles", "key1", "key2", "bands"])
    return digest


def _sets(size: int, count: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = distinct_shingles(part["text"], size)
                least = minima(shingles, bounds, count)
                yield pa.RecordBatch.from_arrays(
                    [part["node"], pa.array([x.tobytes() for x in least], pa.binary()),
                     pa.array([shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])],
                              pa.binary())], ["node", "sketch", "shingles"])
    return sets


def _alike(percent: int, count: int) -> Probe:
    share = percent / 100
    # Six standard deviations below the threshold, so that signatures reject no true link.
    enough = (share - 6 * math.sqrt(share * (1 - share) / count)) * count

    def probe(sketches: list[np.ndarray], sizes: np.ndarray) -> Callable:
        stacked = np.stack(sketches)
        return lambda sketch, size: np.count_nonzero(stacked == sketch, axis=1) >= enough
    return probe


def find_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles overlap by ``percent`` or more.

    Words are split at ASCII white space, with A-Z lower-cased.  A text with fewer than ``size``
    words has its whole word sequence as its one shingle; a text without words has none and is
    linked with nothing.  Returns doc_id, text_hash (tells apart rows with the same id), n_shingles,
    component_id and kept as :func:`rxstat.llm.bucket_links.grouped` does; rows without an id take
    part like all others.
    """
    bands, rows = banding(percent / 100)
    texts = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    digests = saved(texts.mapInArrow(_digest(size, bands, rows), DIGESTS).withColumn(
        "row", F.monotonically_increasing_id()), "shingle-digests")
    buckets = classes_of(digests).select("node", F.explode("bands").alias("bucket")).distinct()
    return grouped(docs, digests, shared_buckets(buckets), _sets(size, bands * rows), percent,
                   _alike(percent, bands * rows))
