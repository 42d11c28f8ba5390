"""Language identification by fusing independent evidence with Bayes' rule.

The text speaks through byte trigrams, learnt from texts of known language.  The language that a
page's markup declares, the suffix of its address and its host add what grouped counts over all
records say of them.  A host's prior is smoothed towards its domain's, and that towards the prior of
all records, so hosts with few pages say little.

``und`` stands for text in none of the known languages: its trigrams are equally likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstat.llm.storage import saved, text_hash
from rxstat.llm.words import LOWER, slices, utf8

BUCKETS = 1 << 14
UNKNOWN = "und"
#: Neighbouring trigrams share two of their bytes, so each counts as a third of a witness.
WITNESS = 1 / 3
#: Records that a smoothed prior counts for.
STRENGTH = 20.0
LETTERS = np.zeros(256, bool)
LETTERS[ord("a"):ord("z") + 1] = True
LETTERS[128:] = True
#: How much more probable, as a logarithm, an unknown language must be than the known ones.
DOUBT = 15.0


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each run of three bytes with a letter in it, and where each text's runs start.

    Runs beside digits are left out, as keys and codes are in no language, unless a text has no others.
    """
    data, bounds = utf8(texts)
    data = np.concatenate([LOWER[data], np.zeros(2, np.uint8)])
    wide = data.astype(np.uint32)
    joined = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(18)
    letter = LETTERS[data]
    use = letter[:-2] | letter[1:-1] | letter[2:]
    for back in (1, 2):
        ends = bounds[1:] - back
        use[ends[ends >= 0]] = False
    lettered = use.copy()
    digit = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
    text = np.searchsorted(bounds, digit, "right")
    for shift in range(-4, 3):
        beside = digit + shift
        use[beside[(beside >= bounds[text - 1]) & (beside < bounds[text])]] = False
    starts = np.concatenate([[0], np.cumsum(use)])[bounds]
    use |= lettered & np.repeat(np.diff(starts) == 0, np.diff(bounds))
    return joined[use], np.concatenate([[0], np.cumsum(use)])[bounds]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            buckets, bounds = _trigrams(part["text"])
            for code, a, b in zip(part["language"].to_pylist(), bounds[:-1], bounds[1:]):
                total = counts.setdefault(code, np.zeros(BUCKETS, np.int64))
                total += np.bincount(buckets[a:b], minlength=BUCKETS)
    for code, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([code] * len(at)), pa.array(at), pa.array(total[at])],
                                         ["language", "bucket", "n"])


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each trigram bucket in each of them.

    ``labelled`` has ``text`` and ``language``; labels other than two-letter codes are passed over,
    which bounds the table that reaches the driver.
    """
    rows = labelled.where(F.col("language").rlike("^[a-z]{2}$")).select("text", "language")
    counts = (rows.mapInArrow(_count, "language string, bucket long, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n"))).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.full((len(languages) + 1, BUCKETS), 0.5)
    for row, code in enumerate(languages):
        own = counts[counts["language"] == code]
        table[row, own["bucket"].to_numpy(np.int64)] += own["n"].to_numpy(np.float64)
    return [*languages, UNKNOWN], np.log(table / table.sum(1, keepdims=True))


def _likelihoods(table: np.ndarray) -> Callable:
    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, bounds = _trigrams(part["text"])
                sums = np.zeros((part.num_rows, len(table)))
                some = np.flatnonzero(np.diff(bounds))
                for row, chances in enumerate(table if len(some) else []):
                    sums[some, row] = np.add.reduceat(chances[buckets], bounds[:-1][some]) * WITNESS
                sums[some, -1] -= DOUBT
                columns = {c: part[c] for c in part.schema.names if c != "text"}
                columns["evidence"] = pa.array(list(sums), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_pydict(columns)
    return likelihoods


def _posterior(logs: Column) -> Column:
    """Probabilities from unnormalised logarithms."""
    shifted = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(shifted, lambda x: x / F.reduce(shifted, F.lit(0.0), add))


def _smoothed(rows: DataFrame, keys: list[str], prior: Column, size: int, name: str) -> DataFrame:
    """Language shares per key, smoothed towards ``prior``, which is the same for all rows of a key."""
    sums = [F.sum(F.col("share")[i]).alias(f"s{i}") for i in range(size)]
    totals = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.first(prior).alias("prior"), *sums)
    shares = F.array(*((F.col(f"s{i}") + STRENGTH * F.col("prior")[i]) / (F.col("n") + STRENGTH) for i in range(size)))
    return totals.select(*keys, shares.alias(name))


def identify(records: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The most probable language of each record and its probability.

    ``records`` has ``id`` (long), ``text``, ``declared``, ``suffix``, ``domain`` and ``host``; any
    may be null, and null evidence says nothing.  A text without letters is ``und`` with
    probability 1, whatever the other evidence.  Returns id, text_hash, language and probability.
    """
    languages, table = model
    size = len(languages)
    facts = ["declared", "suffix", "domain", "host"]
    lettered = F.coalesce(F.col("text").rlike(r"[a-zA-Z]|[^\x00-\x7F]"), F.lit(False))
    scored = records.select("id", text_hash().alias("text_hash"), "text", *facts, lettered.alias("lettered")).mapInArrow(
        _likelihoods(table), "id long, text_hash long, " + ", ".join(f"{c} string" for c in facts)
        + ", lettered boolean, evidence array<double>")
    scored = saved(scored.withColumn("share", _posterior(F.col("evidence"))), "text-languages")
    sums = scored.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(F.col("share")[i]), F.lit(0.0)) for i in range(size))).first()
    overall = [(s + 1) / (sums.n + size) for s in sums[1:]]
    everywhere = F.array(*map(F.lit, overall))
    # What a declaration or suffix says: how much more often than others it goes with a language.
    logs, rows = F.col("evidence"), scored
    for fact in ("declared", "suffix"):
        shares = _smoothed(scored.where(F.col(fact).isNotNull()), [fact], everywhere, size, f"{fact}_shares")
        rows = rows.join(shares, fact, "left")
    domains = _smoothed(scored.where("domain is not null"), ["domain"], everywhere, size, "domain_shares")
    rows = rows.join(domains, "domain", "left").withColumn("domain_shares", F.coalesce("domain_shares", everywhere))
    hosts = _smoothed(rows.where("host is not null"), ["domain", "host"], F.col("domain_shares"), size, "host_shares")
    hosts = hosts.withColumnsRenamed({"domain": "d", "host": "h"})
    rows = rows.join(hosts, F.col("domain").eqNullSafe(F.col("d")) & (F.col("host") == F.col("h")), "left")
    terms = []
    for i in range(size):
        gains = [F.coalesce(F.log(F.col(f"{fact}_shares")[i] / overall[i]), F.lit(0.0)) for fact in ("declared", "suffix")]
        terms.append(reduce(add, gains, logs[i]) + F.log(F.coalesce("host_shares", "domain_shares")[i]))
    rows = rows.select("id", "text_hash", "lettered", F.array(*terms).alias("logs"))
    rows = rows.withColumn("chances", _posterior(F.col("logs")))
    best = F.array_max("chances")
    named = F.array(*map(F.lit, languages))[F.array_position("chances", best).cast("int") - 1]
    silent = ~F.col("lettered")
    return rows.select("id", "text_hash", F.when(silent, UNKNOWN).otherwise(named).alias("language"),
                       F.when(silent, 1.0).otherwise(best).alias("probability"))


def page_records(pages: DataFrame) -> DataFrame:
    """The evidence of web pages: visible text, declared language, and the parts of the address."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]{2})""", 1))
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))

    def known(value: Column) -> Column:
        return F.when(value != "", value)

    return pages.select(F.col("page_id").alias("id"), visible.alias("text"), known(declared).alias("declared"),
                        known(F.substring_index(host, ".", -1)).alias("suffix"),
                        known(F.substring_index(host, ".", -2)).alias("domain"), known(host).alias("host"))


def document_records(docs: DataFrame) -> DataFrame:
    """The evidence of documents: text, declared language and source."""
    return docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                       F.lit(None).cast("string").alias("suffix"), F.lit(None).cast("string").alias("domain"),
                       F.col("source").alias("host"))
