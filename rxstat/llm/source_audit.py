"""How the wording of a corpus differs between its sources, language by language.

Every source of a language is compared with the language as a whole, to list the terms it favours
most, and with every other source, to find those that write alike or apart.  A share of a term is its
smoothed frequency in billionths, and a difference is scored like a chi-square term: the squared
difference of two shares over the expected one.  All arithmetic is on whole numbers, so results do
not depend on the order in which tasks finish.

Scores depend on counts alone, and most terms are rare.  Terms are therefore grouped into cells by
their counts in the two texts compared; the score is worked out once per cell and weighted by the
number of its terms.  For a ranking, cells are ranked by their score, cells of equal score count as
one, and only cells that reach into the wanted ranks are expanded to terms again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxstat.llm.storage import saved
from rxstat.llm.words import slices, utf8

#: ASCII letters in lower case and all bytes of other characters stay; the rest becomes a space.
TERM_BYTES = np.full(256, 0x20, np.uint8)
TERM_BYTES[0x41:0x5B] = TERM_BYTES[0x61:0x7B] = np.arange(0x61, 0x7B)
TERM_BYTES[0x80:] = np.arange(0x80, 0x100)
LEAST_DOCUMENTS = 3
MOST_TERMS = 200


def terms_of(texts: pa.Array) -> pa.ListArray:
    """The terms of each text: runs of letters and of characters beyond ASCII."""
    data, bounds = utf8(texts)
    spaced = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                   [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(TERM_BYTES[data])])
    return pc.ascii_split_whitespace(spaced)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 16 << 20):
            lists = terms_of(part["text"])
            found = lists.flatten().dictionary_encode()
            names, codes = found.dictionary, found.indices.to_numpy()
            document = pc.list_parent_indices(lists).to_numpy()
            group = pa.StructArray.from_arrays([part["lang"], part["source"]], ["lang", "source"])
            labels = pa.table({"lang": group.field(0), "source": group.field(1)})
            groups = labels.group_by(["lang", "source"]).aggregate([])
            numbered = groups.append_column("number", pa.array(np.arange(len(groups))))
            order = labels.append_column("row", pa.array(np.arange(len(labels)))).join(
                numbered, ["lang", "source"]).sort_by("row")["number"].to_numpy()
            size = max(1, len(names))
            within, n = np.unique(document.astype(np.int64) * size + codes, return_counts=True)
            cell = order[within // size] * size + within % size
            by_cell = np.argsort(cell, kind="stable")
            starts = np.flatnonzero(np.diff(cell[by_cell], prepend=-1))
            cell = cell[by_cell][starts]
            counts = np.add.reduceat(n[by_cell], starts) if len(starts) else n
            holders = np.diff(starts, append=len(by_cell))
            # One more row per group, without a term, tells that the group exists.
            own = pa.array(np.concatenate([cell // size, np.arange(len(groups))]))
            terms = pa.concat_arrays([names.take(pa.array(cell % size)).cast(pa.string()), pa.nulls(len(groups), pa.string())])
            none = np.zeros(len(groups), np.int64)
            whole = pa.table({
                "lang": groups["lang"].take(own), "source": groups["source"].take(own), "term": terms,
                "n": pa.array(np.concatenate([counts, none])), "docs": pa.array(np.concatenate([holders, none]))})
            yield from whole.combine_chunks().to_batches(max_chunksize=50_000)


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The terms that at least ``least_documents`` documents of a language hold, and all groups.

    Terms come with their count in the language (``total``) and in each source that has them
    (``counts``, an array of source and n).  Groups are the pairs of lang and source that occur.
    """
    labels = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = saved(docs.select(*labels).mapInArrow(_count, "lang string, source string, term string, n long, docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = (counted.where("term <> ''").groupBy("lang", "term")
             .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts"))
             .where(F.col("docs") >= least_documents))
    return saved(terms.drop("docs"), "kept-terms"), counted.where("term is null").select("lang", "source")


def share(count: str, tokens: str, terms: str) -> Column:
    """The smoothed share of a term in a text of so many tokens, in billionths and at least 1."""
    return F.expr(f"1 + (cast(1000000000 as decimal(18,0)) * cast({count} + 1 as decimal(18,0)))"
                  f" div cast({tokens} + {terms} as decimal(20,0))")


def divergence(own: str, expected: str) -> Column:
    """The squared difference of two shares over the expected share, rounded down."""
    return F.expr(f"(({own} - {expected}) * ({own} - {expected})) div {expected}")


def favoured_terms(terms: DataFrame, sizes: DataFrame, most: int = MOST_TERMS) -> DataFrame:
    """Of each group the ``most`` terms whose share exceeds the language's by most.

    ``sizes`` holds tokens per group, and tokens and kept terms per language.
    """
    group = ["lang", "source"]
    placed = terms.select("lang", "term", "total", F.inline("counts"))
    cells = (placed.groupBy(*group, "n", "total").agg(F.count("*").alias("terms")).join(sizes, group)
             .withColumn("p", share("n", "tokens", "lang_terms")).withColumn("q", share("total", "lang_tokens", "lang_terms"))
             .where("p > q").select(*group, "n", "total", "terms", divergence("p", "q").alias("value")))
    cells = saved(cells, "term-cells")
    values = cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    above = Window.partitionBy(*group).orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    reached = values.withColumn("above", F.coalesce(F.sum("terms").over(above), F.lit(0))).where(F.col("above") < most)
    wanted = saved(cells.join(reached.drop("terms"), [*group, "value"]).drop("terms"), "wanted-cells")
    expanded = placed.join(wanted, [*group, "n", "total"])
    place = F.row_number().over(Window.partitionBy(*group, "value").orderBy("term"))
    return (expanded.withColumn("place", place).where(F.col("place") <= most)
            .withColumn("rank", (F.col("above") + F.col("place")).cast("int")).where(F.col("rank") <= most)
            .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def _pair_cells(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """How many terms have count n in source and count m in other, for each pair with source < other."""
    pair = ["lang", "source", "other"]
    counts = F.array_sort("counts")
    both = terms.select("lang", F.posexplode(counts).alias("at", "one"), counts.alias("counts")).select(
        "lang", "one", F.explode(F.slice("counts", F.col("at") + 2, F.size("counts"))).alias("two"))
    shared = saved(both.groupBy("lang", F.col("one.source").alias("source"), F.col("two.source").alias("other"),
                                F.col("one.n").alias("n"), F.col("two.n").alias("m")).agg(F.count("*").alias("terms")), "pair-cells")
    single = terms.select("lang", F.inline("counts")).groupBy("lang", "source", "n").agg(F.count("*").alias("terms"))
    names = sizes.select("lang", "source", "lang_terms")
    others = names.select("lang", F.col("source").alias("other"))
    pairs = names.join(others, "lang").where("source < other")
    in_first = single.join(others, "lang").where("source < other")
    in_second = single.withColumnsRenamed({"source": "other", "n": "m"}).join(names, "lang").where("source < other")

    def cell(rows: DataFrame, n: str, m: str, weight: str) -> DataFrame:
        return rows.selectExpr(*pair, f"cast({n} as long) n", f"cast({m} as long) m", f"cast({weight} as long) terms")

    # Terms of one source alone are all its terms less the shared ones, and those of neither are the rest.
    parts = [cell(shared, "n", "m", "terms"), cell(shared, "n", "0", "-terms"), cell(shared, "0", "m", "-terms"),
             cell(shared, "0", "0", "terms"), cell(in_first, "n", "0", "terms"), cell(in_first, "0", "0", "-terms"),
             cell(in_second, "0", "m", "terms"), cell(in_second, "0", "0", "-terms"), cell(pairs, "0", "0", "lang_terms")]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole.groupBy(*pair, "n", "m").agg(F.sum("terms").alias("terms"))


def source_distances(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every source's distance from each other source of its language, the farthest first."""
    cells = saved(_pair_cells(terms, sizes).where("terms > 0"), "pair-cells")
    swapped = cells.select("lang", F.col("other").alias("source"), F.col("source").alias("other"),
                           F.col("m").alias("n"), F.col("n").alias("m"), "terms")
    own = sizes.select("lang", "source", "tokens", "lang_terms")
    other = sizes.select("lang", F.col("source").alias("other"), F.col("tokens").alias("other_tokens"))
    scored = (cells.union(swapped).join(own, ["lang", "source"]).join(other, ["lang", "other"])
              .withColumn("p", share("n", "tokens", "lang_terms")).withColumn("q", share("m", "other_tokens", "lang_terms"))
              .groupBy("lang", "source", "other").agg(F.sum(divergence("p", "q") * F.col("terms").cast("decimal(18,0)")).alias("value")))
    pairs = own.select("lang", "source").join(other.select("lang", "other"), "lang").where("source <> other")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.join(scored, ["lang", "source", "other"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                    F.coalesce(F.col("value").cast("long"), F.lit(0)).alias("value"))
            .withColumn("rank", rank))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Rank what sets each source of ``docs`` (text, lang, source) apart.

    Returns lang, source, part, item, value and rank.  Rows of part ``pair`` compare a source with
    each other source of its language; rows of part ``term`` list up to ``most_terms`` terms that it
    favours over the language as a whole.  Terms are runs of letters, with A-Z lower-cased, and of
    characters beyond ASCII; those in fewer than ``least_documents`` documents of the language do not
    count.  Missing texts and labels are taken as empty, and equal values rank by item in UTF-8 order.
    A source without terms is compared like all others; where a language keeps no terms, all its
    distances are 0.  Without documents there are no rows.
    """
    terms, groups = kept_terms(docs, least_documents)
    languages = terms.groupBy("lang").agg(F.count("*").alias("lang_terms"), F.sum("total").alias("lang_tokens"))
    tokens = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("tokens"))
    sizes = saved(groups.join(tokens, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0), "group-sizes")
    return source_distances(terms, sizes).union(favoured_terms(terms, sizes, most_terms))
