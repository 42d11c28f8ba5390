"""Joining documents whose sets of word n-grams are similar, by parity sketches.

A parity sketch is a long row of bits in which every n-gram of a set flips one.  An n-gram that two
sets share cancels out, so their sketches differ in at most as many bits as the sets differ in
members.  The join uses this twice:

* **To find candidates.**  Sets are put into bands by size, and the sketches of a band are cut into
  more parts than two similar sets of that band can differ in.  By the pigeonhole principle at least
  one part is equal.  Of each set, only as many parts as can differ, plus one, become buckets: those
  in which most n-grams fell, as these are the least likely to be equal by chance.  As all sets
  prefer their parts in the same order, the first one that two sets share is among both choices.
* **To dismiss candidates.**  The same bits, folded to four to eight per n-gram, give a lower bound of the
  difference by counting.  Only pairs within the allowed difference are compared in full.

Sets of a few hundred n-grams or more would need hundreds of parts.  Of these sets only the first
``PARTS`` parts take part.  N-grams fall into parts at random, so how many of them differ is known
up to chance; the choice leaves five standard deviations of room, which misses less than one in a
million pairs at the very threshold.  Smaller sets miss none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxstat.llm.bucket_links import Probe, classes_of, grouped, shared_buckets
from rxstat.llm.near_dedup import distinct_shingles, set_names
from rxstat.llm.storage import saved, text_hash
from rxstat.llm.words import mix, slices

PARTS = 64
DIGESTS = "doc_id long, text_hash long, n_shingles long, key1 long, key2 long, parts array<long>"


def most_differing(one: int, two: int, percent: int) -> int:
    """In how many members sets of these sizes can differ and still be ``percent`` similar."""
    return (100 - percent) * (one + two) // (100 + percent)


def _parts_needed(low: int, percent: int) -> int:
    """How many parts the sketches of sets from ``low`` to twice its size have."""
    largest = 2 * low - 1
    # A tenth more than the pigeonhole principle asks for, so that parts without n-grams are not needed.
    return math.ceil(1.1 * most_differing(largest, largest * 100 // percent, percent)) + 2


def _choice(size: int, partner: int, parts: int, percent: int) -> int:
    """How many of its parts a set needs as buckets, given its largest partner in the band."""
    differ = most_differing(size, partner, percent)
    if not differ:
        return 0  # Only an equal set is similar enough.
    if parts <= PARTS:
        return differ + 1
    share = 1 - (1 - 1 / parts) ** differ
    return min(PARTS, math.ceil(PARTS * share + 5 * math.sqrt(PARTS * share * (1 - share))) + 1)


def _band_parts(shingles: np.ndarray, bounds: np.ndarray, low: int, percent: int) -> list[np.ndarray]:
    """The chosen parts of each set's sketch in the band of sets from ``low`` to twice its size."""
    parts, sizes = _parts_needed(low, percent), np.diff(bounds)
    used = min(parts, PARTS)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    part = ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    taken = part < used
    # Sorted shingles lie part by part, so each part of each set is one run.
    cell = (owner * used + part)[taken]
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    content = np.zeros(len(sizes) * used, np.uint64)
    count = np.zeros(len(sizes) * used, np.int64)
    if len(starts):
        # A part is kept as the XOR of the names of its set bits: pairs of equal bits cancel here as well.
        content[cell[starts]] = np.bitwise_xor.reduceat(mix(shingles[taken]), starts)
        count[cell[starts]] = np.diff(starts, append=len(cell))
    names = mix(content ^ mix(np.tile(np.arange(used, dtype=np.uint64) + np.uint64(low << 16), len(sizes))))
    fullest_first = (255 - np.minimum(count, 255)).astype(np.uint64) << np.uint64(56)
    order = np.sort((fullest_first | names >> np.uint64(8)).reshape(len(sizes), used), axis=1)
    chosen = []
    for row, size in zip(order, sizes):
        n = _choice(int(size), min(int(size) * 100 // percent, (2 * low - 1) * 100 // percent if size < 2 * low else 2 * low - 1),
                    parts, percent)
        row = row[:n]
        # Where parts are drawn, one without n-grams says nothing.
        chosen.append(row if parts <= PARTS else row[row >> np.uint64(56) < 255])
    return chosen


def sketch_parts(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> list[np.ndarray]:
    """The buckets of each set: similar but different sets have at least one in common."""
    sizes = np.diff(bounds)
    out: list[list[np.ndarray]] = [[] for _ in sizes]

    def add(rows: np.ndarray, low: int) -> None:
        if len(rows):
            own = np.concatenate([[0], np.cumsum(sizes[rows])])
            some = np.concatenate([shingles[bounds[r]:bounds[r + 1]] for r in rows])
            for r, found in zip(rows, _band_parts(some, own, low, percent)):
                out[r].append(found)

    bands = np.frexp(np.maximum(sizes, 1))[1] - 1  # The band of 2**k to 2**(k + 1) - 1.
    for k in np.unique(bands[sizes > 0]):
        low = 1 << int(k)
        add(np.flatnonzero((bands == k) & (sizes > 0)), low)
        # Sets at the lower edge also meet the largest ones of the band below.
        add(np.flatnonzero((bands == k) & (sizes <= (low - 1) * 100 // percent)), low // 2) if low > 1 else None
    return [np.concatenate(found) if found else np.zeros(0, np.uint64) for found in out]


def folded_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity sketch of one set, folded to a power of two of at least four bits per member.

    With fewer bits, many differing members fall on the same ones, and sets far below the threshold pass.
    """
    bits = max(32, 4 << (len(shingles) - 1).bit_length())
    flips = np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.uint32)


def folded_to(sketch: np.ndarray, length: int) -> np.ndarray:
    """Sketches (the last axis) of ``length`` numbers, from ones of that length or a multiple."""
    return np.bitwise_xor.reduce(sketch.reshape(*sketch.shape[:-1], -1, length), axis=-2)


def differing_bits(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The Hamming distance of folded sketches; the longer ones are folded to the others' length."""
    length = min(one.shape[-1], two.shape[-1])
    return np.bitwise_count(folded_to(one, length) ^ folded_to(two, length)).sum(axis=-1, dtype=np.int64)


def _within(percent: int) -> Probe:
    def probe(sketches: list[np.ndarray], sizes: np.ndarray) -> Callable:
        lengths = np.array([len(s) for s in sketches])
        alike = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths)}
        stacked = {n: np.stack([sketches[i] for i in rows]) for n, rows in alike.items()}

        def close(sketch: np.ndarray, size: int) -> np.ndarray:
            found = np.zeros(len(sketches), bool)
            for length, rows in alike.items():
                rows_near = 100 * np.minimum(size, sizes[rows]) >= percent * np.maximum(size, sizes[rows])
                if rows_near.any():
                    bits = differing_bits(stacked[length][rows_near], sketch)
                    rows = rows[rows_near]
                    found[rows] = bits <= most_differing(size, sizes[rows], percent)
            return found
        return close
    return probe


def _digest(size: int, percent: int) -> Callable:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = distinct_shingles(part["text"], size)
                parts = sketch_parts(shingles, bounds, percent)
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
                flat = np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64)
                names = [pa.array(k.view(np.int64)) for k in set_names(shingles, bounds)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(np.diff(bounds), pa.int64()), *names,
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                    ["doc_id", "text_hash", "n_shingles", "key1", "key2", "parts"])
    return digest


def _sets(size: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = distinct_shingles(part["text"], size)
                own = [shingles[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["node"], pa.array([folded_sketch(s).tobytes() for s in own], pa.binary()),
                     pa.array([s.tobytes() for s in own], pa.binary())], ["node", "sketch", "shingles"])
    return sets


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose sets of ``size``-word n-grams are at least ``percent`` similar.

    Words are split at ASCII white space, with A-Z lower-cased.  A text with fewer than ``size``
    words has its whole word sequence as its one n-gram; a text without words, or none at all, has
    none and is linked with nothing.  Returns one row per document with the columns of
    :func:`rxstat.llm.bucket_links.grouped`; rows without an id take part like all others, and
    further columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    digests = saved(texts.mapInArrow(_digest(size, percent), DIGESTS).withColumn(
        "row", F.monotonically_increasing_id()), "parity-digests")
    buckets = classes_of(digests).select("node", F.explode("parts").alias("bucket"))
    return grouped(docs, digests, shared_buckets(buckets), _sets(size), percent, _within(percent))
