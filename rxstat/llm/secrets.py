"""Secrets in texts, found through an inverted index of trigrams.

Each rule's regular expression implies a Boolean query over trigrams.  The index lists, for the
trigrams that any rule needs, the documents that contain them; intersecting these lists gives each
rule's candidates, and only those are matched against the expression.  A rule that implies no
trigram scans all documents.  All of it runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstat.llm.storage import text_hash
from rxstat.llm.trigram_rules import ALL, clauses, trigram_query, trigrams


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have ``least`` characters, or the match does not count."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


ASSIGN = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", r"[0-9a-f]{24,}")
BASE = [ASSIGN, ACCESS, HEX]
RULES = [
    *BASE,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]


def postings(docs: DataFrame, wanted: set[str]) -> DataFrame:
    """The inverted index: a row per document and trigram of ``wanted`` that its text contains."""
    lowered = docs.select("doc_id", text_hash().alias("text_hash"), F.lower("text").alias("lowered"))
    present = F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in sorted(wanted)))
    return lowered.select("doc_id", "text_hash", F.explode(F.array_compact(present)).alias("trigram"))


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document, the kinds of those rules whose trigram query it satisfies."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    rows = [(kind, number, trigram, len(clause)) for kind, query in queries.items()
            for number, clause in enumerate(clauses(query)) for trigram in sorted(clause)]
    terms = docs.sparkSession.createDataFrame(rows, "kind string, clause int, trigram string, needed int")
    index = postings(docs, set().union(*map(trigrams, queries.values()))).distinct()
    met = (index.join(F.broadcast(terms), "trigram").groupBy("doc_id", "text_hash", "kind", "clause", "needed")
           .count().where("count = needed"))
    return met.groupBy("doc_id", "text_hash").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule) -> Column:
    """Start, end and kind of the rule's matches in code points, from the text between them."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("found"), tested.alias("tested"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.char_length(x["gap"])
        end = begin + F.coalesce(F.char_length(x["found"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.char_length(x["tested"]) >= rule.least, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.reduce(steps, start, step, lambda done: done["spans"])


def _labelled(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The spans of all rules' matches: one row per document with doc_id and ``spans``.

    ``spans`` lists (start, order, kind, end) by start and then by the order of the rules; positions
    count code points and ends are exclusive.  Null texts count as empty.
    """
    indexed = [r for r in rules if trigram_query(r.pattern) != ALL]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_hash().alias("text_hash"))
    kinds = candidates(docs, indexed).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "kinds")
    rows = rows.join(kinds.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id"))
                     & (F.col("text_hash") == F.col("hash")), "left")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    found = []
    for order, rule in enumerate(rules):
        worth = F.array_contains("kinds", rule.kind) if rule in indexed else F.col("text").rlike(rule.pattern)
        found.append(F.when(worth, _labelled(_spans(F.col("text"), rule), order, rule.kind)).otherwise(none))
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
