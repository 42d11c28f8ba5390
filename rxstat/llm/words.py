"""Hashes of words and word shingles for whole Arrow batches of texts.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]`` with A-Z lower-cased.  Words are hashed by
tabulation: each (position, byte) pair has a random 64-bit number, and a word's hash mixes their
sum.  Equal words always have equal hashes, on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_POSITIONS = 64
_TABLE = np.random.Generator(np.random.PCG64(20240229)).integers(
    0, 2**64, (_POSITIONS, 256), dtype=np.uint64)
_TABLE = _TABLE[:, LOWER]
_TABLE[:, SPACE] = 0
_TABLE = _TABLE.ravel()
_BLOCK_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that similar inputs have unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset where each text starts (nulls are empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where the words of each text start."""
    data, bounds = utf8(column)
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_text = bounds[:-1][bounds[:-1] < len(data)]
    first[starts_text] = inside[starts_text]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # Whole words of about _CHUNK bytes at a time keep the temporary arrays small.
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + _CHUNK)))
        stop = starts[end] if end < len(starts) else len(data)
        begin = starts[at:end] - starts[at]
        part = data[starts[at]:stop]
        position = np.arange(len(part)) - np.repeat(begin, np.diff(begin, append=len(part)))
        terms = _TABLE[((position & (_POSITIONS - 1)) << 8) | part]
        if position.max() >= _POSITIONS:
            terms *= _BLOCK_BASE ** (position // _POSITIONS).astype(np.uint64)
        hashes[at:end] = np.add.reduceat(terms, begin)
        at = end
    return mix(hashes), np.searchsorted(starts, bounds)


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and where each text's runs start.

    A text with fewer words has its whole word sequence as its only run, and one without words
    has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    starts = np.repeat(bounds[:-1] - out_bounds[:-1], runs) + np.arange(out_bounds[-1])
    ends = np.repeat(bounds[1:], runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.full(len(starts), 0x51_7C_C1_B7, np.uint64)
    for k in range(size):
        word = np.where(starts + k < ends, padded[starts + k], np.uint64(k + 1))
        out = (out + word) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return mix(out), out_bounds


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end
