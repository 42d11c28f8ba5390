"""Passages of benchmark items in documents.

1. A passage can only resemble an item if they share a word shingle.  The shared shingles tell which
   item-sized windows of a document are worth a look; all other windows have similarity zero.
2. Each such window gets a 64-bit SimHash, as has each item.  The hashes are cut into one block more
   than the radius, so two hashes within the radius agree on a block; windows meet the items of their
   size through equal blocks.
3. The pairs within the radius are verified: shared shingles over all shingles, each weighted by how
   often it occurs.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstat.llm.storage import saved, text_hash

SIZE = 5
SIMILARITY = 0.8
#: Two of 1,000 pairs of the least similarity have hashes that are further apart.
RADIUS = 19
MOST_BROADCAST = 1_000_000


def _word_hashes(text: str = "text") -> Column:
    """Hashes of the words of a text: runs of letters and digits in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of ``SIZE`` words."""
    starts = F.when(F.size(words) >= SIZE, F.sequence(F.lit(0), F.size(words) - SIZE)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(words[i + k] for k in range(SIZE))))


def _numbered(shingles: Column) -> Column:
    """Repeats of a shingle told apart, so that set operations weigh shingles by their count."""
    return F.transform(shingles, lambda s, i: F.xxhash64(
        s, F.size(F.filter(F.slice(shingles, 1, i), lambda earlier: earlier == s))))


def simhash(shingles: Column) -> Column:
    """Bit b is set if most shingle hashes have it set."""
    def majority(b: Column) -> Column:
        return F.aggregate(shingles, F.lit(0), lambda n, h: n + F.when(
            F.getbit(h, b) == 1, 1).otherwise(-1)) > 0
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, b: F.when(
        majority(b), bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(bits))


def blocks(bits: Column, radius: int = RADIUS) -> Column:
    """The hash in ``radius + 1`` numbered blocks; hashes within the radius share one at least."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(bits, a).bitwiseAND(
        F.lit((1 << (b - a)) - 1)).alias("value")) for k, (a, b) in enumerate(zip(edges, edges[1:]))))


def item_shingles(benchmark: DataFrame) -> DataFrame:
    """Items of at least ``SIZE`` words, with their number of words and shingles."""
    items = benchmark.where("item_id is not null").select("item_id", _word_hashes().alias("words"))
    items = items.select("item_id", F.size("words").alias("n_words"), _shingles(F.col("words")).alias("shingles"))
    return items.where(F.size("shingles") > 0)


def candidate_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Windows that share a shingle with an item at the same offset: document, start and size."""
    seeds = saved(items.select("n_words", F.posexplode("shingles").alias("offset", "shingle")).distinct(), "item-shingles")
    words = docs.select("doc_id", "text_hash", _word_hashes().alias("words"))
    places = words.select("doc_id", "text_hash", F.size("words").alias("length"),
                          F.posexplode(_shingles(F.col("words"))).alias("place", "shingle"))
    # The benchmark's size does not follow the corpus, but it is checked all the same.
    if seeds.count() <= MOST_BROADCAST:
        seeds = F.broadcast(seeds)
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("offset"), F.col("length") - F.col("n_words")))
    return places.join(seeds, "shingle").select("doc_id", "text_hash", start.alias("start"), "n_words").distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                  radius: int = RADIUS) -> DataFrame:
    """Documents that hold a passage of a benchmark item, up to small changes.

    Returns doc_id, text_hash (``xxhash64`` of the text, which tells apart rows with the same id),
    item_id and the best ``similarity`` of a window of the document, for each document and item that
    reach it.  Case, punctuation and white space do not matter.  Items of fewer than five words are
    not searched for, as such runs occur by chance.
    """
    docs = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    items = saved(item_shingles(benchmark), "benchmark-items")
    windows = saved(candidate_windows(docs, items).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "n_words")).alias("windows")), "windows")
    windows = windows.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "windows")
    texts = docs.join(windows, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    texts = texts.select("doc_id", "text_hash", "windows", _word_hashes().alias("words"))
    texts = texts.select("doc_id", "text_hash", "windows", _shingles(F.col("words")).alias("shingles"))
    found = texts.select("doc_id", "text_hash", "shingles", F.explode("windows").alias("window")).select(
        "doc_id", "text_hash", F.col("window.n_words").alias("n_words"),
        F.slice("shingles", F.col("window.start") + 1, F.col("window.n_words") - SIZE + 1).alias("shingles"))

    def hashed(rows: DataFrame, prefix: str) -> DataFrame:
        rows = rows.withColumn("bits", simhash(F.col("shingles"))).withColumn("numbered", _numbered(F.col("shingles")))
        rows = rows.drop("shingles").withColumn("at", F.explode(blocks(F.col("bits"), radius)))
        return rows.withColumnsRenamed({"bits": f"{prefix}_bits", "numbered": f"{prefix}_numbered"})

    pairs = hashed(found, "window").join(hashed(items, "item"), ["n_words", "at"]).where(
        F.bit_count(F.col("window_bits").bitwiseXOR(F.col("item_bits"))) <= radius)
    shared = F.size(F.array_intersect("window_numbered", "item_numbered"))
    either = F.size(F.array_union("window_numbered", "item_numbered"))
    return (pairs.withColumn("similarity", shared / either).where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("similarity").alias("similarity")))
