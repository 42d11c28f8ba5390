"""An interpolated modified Kneser-Ney bigram model, counted by Spark and mapped by its workers.

Counting sends packed arrays of distinct word pairs to shards.  A pair's shard depends on both words,
so the successors of a very frequent word spread over many shards.  Each shard writes its pairs as
sorted arrays of hashes and counts below the shared folder.  A second exchange gathers what is known
of each word.  Scoring maps these files into memory and looks tokens up by binary search; the
machine's page cache holds one copy for all its workers, and nothing passes through the driver but a
few sums per shard.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstat.llm.words import mix, slices, word_hashes
from rxstat.session import new_run_dir

END, START = np.uint64(0xE7D), np.uint64(0x57A27)
FLUSH = 4_000_000
SPREAD = 8
# What is kept of each word: its tokens, the distinct words before it, and how many of its distinct
# successors follow it once, twice, three times, four times, and at all.
WORD = ["tokens", "before", "once", "twice", "thrice", "four", "after"]
SUMS = ["tokens", "words", "pairs", "once", "twice", "thrice", "four", "b1", "b2", "b3", "b4"]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and then one end, and where the tokens of each text start."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def previous(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each token; texts begin with a start."""
    before = np.roll(words, 1)
    before[bounds[:-1]] = START
    return before


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + word)


def _word_shard(word: np.ndarray, shards: int) -> np.ndarray:
    return ((word >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)


def _pair_shard(before: np.ndarray, word: np.ndarray, shards: int) -> np.ndarray:
    groups = max(1, shards // SPREAD)
    return _word_shard(before, groups) + groups * ((word >> np.uint64(9)) % np.uint64(
        max(1, shards // groups))).astype(np.int64)


def _summed(key: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sorted distinct keys, a row that holds each, and the columns summed by key."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
    return key[first], order[first], [np.add.reduceat(c[order], first) if len(key) else c for c in columns]


def _batch(shards: list[int], blobs: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(blobs, pa.large_binary()).cast(pa.binary())],
                                      ["shard", "packed"])


def _by_shard(shard: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Runs of a sorted array of shard numbers."""
    ends = np.searchsorted(shard, np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(ends)).tolist():
        yield s, slice(ends[s], ends[s + 1])


def _packed_pairs(before: np.ndarray, word: np.ndarray, shards: int) -> pa.RecordBatch:
    _, row, (count,) = _summed(_pair_key(before, word), [np.ones(len(word), np.uint32)])
    before, word = before[row], word[row]
    shard = _pair_shard(before, word, shards)
    order = np.lexsort((before, shard))
    before, word, count, shard = before[order], word[order], count[order].astype(np.uint32), shard[order]
    names, blobs = [], []
    for s, part in _by_shard(shard, shards):
        own = before[part]
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        runs = np.diff(first, append=len(own)).astype(np.uint32)
        head = np.array([len(first), len(own)], np.uint64)
        names.append(s)
        blobs.append(b"".join(a.tobytes() for a in (head, own[first], word[part], runs, count[part])))
    return _batch(names, blobs)


def _unpacked_pairs(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, rows = np.frombuffer(blob, np.uint64, 2).astype(np.int64).tolist()
    before = np.frombuffer(blob, np.uint64, n, 16)
    word = np.frombuffer(blob, np.uint64, rows, 16 + 8 * n)
    runs = np.frombuffer(blob, np.uint32, n, 16 + 8 * (n + rows))
    return np.repeat(before, runs), word, np.frombuffer(blob, np.uint32, rows, 16 + 8 * (n + rows) + 4 * n)


def _count(shards: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = tokens(part["text"])
                held.append((previous(words, bounds), words))
                size += len(words)
                if size >= FLUSH:
                    yield _packed_pairs(*map(np.concatenate, zip(*held)), shards)
                    held, size = [], 0
        if held:
            yield _packed_pairs(*map(np.concatenate, zip(*held)), shards)
    return count


def _store(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """Write arrays to a file of the shared folder; a repeated task replaces its own file whole."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        for array in arrays:
            out.write(array.tobytes())
    system.move(part, f"{path}/{name}")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """All blobs of each shard, from rows sorted by shard."""
    shard, blobs = None, []
    for batch in batches:
        for s, blob in zip(batch["shard"].to_pylist(), batch["packed"].to_pylist()):
            if s != shard and blobs:
                yield shard, blobs
                blobs = []
            shard = s
            blobs.append(blob)
    if blobs:
        yield shard, blobs


def _packed_words(word: np.ndarray, columns: list[np.ndarray], shards: int) -> pa.RecordBatch:
    shard = _word_shard(word, shards)
    order = np.argsort(shard, kind="stable")
    word, columns, shard = word[order], [c[order].astype(np.uint64) for c in columns], shard[order]
    names, blobs = [], []
    for s, part in _by_shard(shard, shards):
        names.append(s)
        # Most counts are small: the high bytes, stored together, compress to almost nothing.
        blobs.append(word[part].tobytes() + b"".join(
            np.ascontiguousarray(c[part].view(np.uint8).reshape(-1, 8).T).tobytes() for c in columns))
    return _batch(names, blobs)


def _unpacked_words(blob: bytes) -> np.ndarray:
    rows = len(blob) // (8 * (1 + len(WORD)))
    planes = np.frombuffer(blob, np.uint8, offset=8 * rows).reshape(len(WORD), 8, rows)
    counts = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]
    return np.vstack([np.frombuffer(blob, np.uint64, rows), counts])


def _merge_pairs(folder: str, shards: int) -> Callable:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, blobs in _gathered(batches):
            before, word, count = map(np.concatenate, zip(*map(_unpacked_pairs, blobs)))
            key, row, (count,) = _summed(_pair_key(before, word), [count.astype(np.uint64)])
            _store(folder, f"pairs-{shard}", [key, count.astype(np.uint32)])
            before, word, one = before[row], word[row], np.ones(len(row), np.uint64)
            followed, _, after = _summed(before, [(count == n).astype(np.uint64) for n in (1, 2, 3, 4)] + [one])
            found, _, seen = _summed(word, [count, one])
            yield _packed_words(np.concatenate([found, followed]), [
                np.concatenate([a, b]) for a, b in zip(
                    [*seen, *[np.zeros(len(found), np.uint64)] * 5],
                    [*[np.zeros(len(followed), np.uint64)] * 2, *after])], shards)
    return merge


def _merge_words(folder: str) -> Callable:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, blobs in _gathered(batches):
            word, *columns = np.hstack([_unpacked_words(b) for b in blobs])
            word, _, columns = _summed(word, columns)
            _store(folder, f"words-{shard}", [word, *columns])
            before = columns[1]
            sums = [columns[0].sum(), (columns[0] > 0).sum(), before.sum(), *(c.sum() for c in columns[2:6]),
                    *((before == n).sum() for n in (1, 2, 3, 4))]
            yield pa.RecordBatch.from_pylist([dict(zip(SUMS, map(int, sums)))])
    return merge


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """How much counts of one, two, and three or more are reduced, from the counts of counts."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    found = (1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))


@dataclass(frozen=True)
class Model:
    """A counted model: where its files are, and the sums over all of them."""

    folder: str
    shards: int
    sums: dict[str, int]


def train(docs: DataFrame) -> Model:
    """Count all words and word pairs of the texts."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = re.sub("^file:/+", "file:///", new_run_dir(spark, "language-model"))
    packed = "shard int, packed binary"
    pairs = docs.select("text").mapInArrow(_count(parts), packed)
    words = (pairs.repartition(parts, "shard").sortWithinPartitions("shard")
             .mapInArrow(_merge_pairs(folder, parts), packed))
    sums = (words.repartition(parts, "shard").sortWithinPartitions("shard")
            .mapInArrow(_merge_words(folder), ", ".join(f"{s} long" for s in SUMS)))
    total = sums.agg(*(F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in SUMS)).first()
    return Model(folder, parts, total.asDict())


@lru_cache(maxsize=100_000)
def _mapped(folder: str, name: str) -> np.ndarray:
    """A model file in memory-mapped form; from a store that is not mounted it is fetched first."""
    system, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if system.get_file_info(path).size in (None, 0):
        return np.zeros(0, np.uint8)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with tempfile.NamedTemporaryFile() as local:
        fs.copy_files(path, local.name, source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
        return np.memmap(local.name, np.uint8, "r")


def _looked_up(model: Model, kind: str, shard: np.ndarray, key: np.ndarray, types: list) -> list[np.ndarray]:
    """The columns stored for each key, zero where it is unknown."""
    out = [np.zeros(len(key), np.float64) for _ in types]
    order = np.lexsort((key, shard))
    for s, part in _by_shard(shard[order], model.shards):
        data = _mapped(model.folder, f"{kind}-{s}")
        rows = len(data) // (8 + sum(np.dtype(t).itemsize for t in types))
        if rows:
            at = order[part]
            known, offset = data[:8 * rows].view(np.uint64), 8 * rows
            place = np.minimum(np.searchsorted(known, key[at]), rows - 1)
            hit = known[place] == key[at]
            for column, t in zip(out, types):
                width = np.dtype(t).itemsize * rows
                column[at[hit]] = data[offset:offset + width].view(t)[place[hit]]
                offset += width
    return out


def _discounted(count: np.ndarray, cuts: tuple[float, float, float]) -> np.ndarray:
    return count - np.select([count == 0, count == 1, count == 2], [0, cuts[0], cuts[1]], cuts[2])


def _score(model: Model) -> Callable:
    total = model.sums
    cuts = discounts(*(total[k] for k in ("once", "twice", "thrice", "four")))
    low = discounts(*(total[k] for k in ("b1", "b2", "b3", "b4")))
    known_words, pairs = total["words"], max(total["pairs"], 1)
    # What the discounts of the lower order free, shared by all words and one unknown word.
    freed = (low[0] * total["b1"] + low[1] * total["b2"]
             + low[2] * (known_words - total["b1"] - total["b2"])) / pairs if total["pairs"] else 1.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = tokens(part["text"])
                before = previous(words, bounds)
                names, at = np.unique(np.concatenate([words, before]), return_inverse=True)
                facts = _looked_up(model, "words", _word_shard(names, model.shards), names, [np.uint64] * len(WORD))
                count, left, once, twice, _, _, after = facts
                single = _discounted(left, low) / pairs + freed / (known_words + 1)
                base = np.log10((count + 0.1) / max(total["tokens"] + 0.1 * (known_words + 1), 0.1))
                # A word is followed as often as it occurs, and a start as often as texts end.
                context = count.copy()
                context[names == START] = count[names == END].sum()
                rest = cuts[0] * once + cuts[1] * twice + cuts[2] * (after - once - twice)
                word, prior = at[:len(words)], at[len(words):]
                (pair,) = _looked_up(model, "pairs", _pair_shard(before, words, model.shards),
                                     _pair_key(before, words), [np.uint32])
                seen = context[prior]
                with np.errstate(divide="ignore", invalid="ignore"):
                    chance = np.where(seen > 0, (_discounted(pair, cuts) + rest[prior] * single[word]) / seen, single[word])
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (count[word] > 0, base[word], np.log10(chance))]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(bounds), pa.int64()), pa.array(sums[0].astype(np.int64)),
                     pa.array(sums[1]), pa.array(sums[2])], ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return score


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of each text, with that of a smoothed unigram model beside it.

    Tokens are words, split at ASCII white space with A-Z lower-cased, and one end per text; a null
    text has only the end.  ``n_known`` tokens occur in the training texts.  Perplexity is
    ``10 ** (-score / n_tokens)``.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _score(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed tenth of the documents, by their id; rows without an id belong to it."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 10 == 0
