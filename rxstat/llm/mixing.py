"""Mixing documents to target weights per domain, with soft membership.

A classifier learnt from a labelled table gives each document its probability of every domain.
Rates between 0 and 1 are then fitted so that the expected tokens of each domain match its target:
projected gradient descent on the squared differences.  Targets are exact shares or upper bounds; by
default those of poor and toxic text are bounds, so scarce poor text costs no good text.  Each step is one aggregation to a few sums;
a document's rate follows from its probabilities and these sums, so no state is kept per document.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstat.llm.storage import saved, text_hash

DOMAINS = ["good", "poor", "toxic"]
#: Shares of the mixed corpus's tokens, and the domains whose share may be smaller.
TARGETS = {"good": 0.97, "poor": 0.03, "toxic": 0.0}
AT_MOST = ("poor", "toxic")
MOST_LABELLED = 20_000
FEATURES = 1 << 15
STEPS, TOLERANCE = 40, 2e-4


def domain_of(quality: str = "quality", toxic: str = "toxic") -> Column:
    """The domain's number for a labelled row; null if the labels do not tell."""
    return F.when(F.col(toxic) == 1, 2).when(F.col(quality) == 1, 0).when(F.col(quality) == 0, 1)


def _featured(docs: DataFrame) -> DataFrame:
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+")
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features").transform(
        docs.withColumn("words", words))


def domain_probabilities(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, text_hash, n_tokens, ``domains`` (the probability of each domain) and the columns in ``keep``.

    The classifier learns from at most ``most_labelled`` labelled documents, drawn by a hash of their
    id; it is applied to all documents.  Without labels of two domains all documents are ``good``.
    """
    drawn = (labels.select("doc_id", domain_of().cast("double").alias("label")).where("doc_id is not null and label is not null")
             .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    text = docs.select("doc_id", text_hash().alias("text_hash"), "text", *keep)
    sample = saved(_featured(text.drop(*keep).join(F.broadcast(drawn), "doc_id")).select("label", "features"), "labelled")
    featured = _featured(text)
    n_tokens = F.size(F.filter("words", lambda w: w != "")).cast("long").alias("n_tokens")
    named = {int(r.label) for r in sample.select("label").distinct().collect()}
    if len(named) < 2:
        return featured.select("doc_id", "text_hash", *keep, n_tokens, F.array(F.lit(1.0), F.lit(0.0), F.lit(0.0)).alias("domains"))
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40).fit(sample)
    chances = vector_to_array("probability")
    # The classifier also gives domains that no label names a small probability.
    domains = F.array(*(F.get(chances, F.lit(i)) if i in named else F.lit(0.0) for i in range(len(DOMAINS))))
    return model.transform(featured).select("doc_id", "text_hash", *keep, n_tokens, domains.alias("domains"))


def wanted_tokens(available: list[float], weights: list[float], bounded: tuple[int, ...] = (1, 2)) -> list[float]:
    """The tokens to take of each domain, given what there is and the shares of the mix.

    Domains without text or share are left out.  Those not ``bounded`` keep the proportions of their
    shares exactly, so the scarcest one is taken whole and limits the others; if all are bounded, the
    first is taken whole.  Of each bounded domain the mix holds as much as there is, up to its share.
    """
    held = [i for i, (a, w) in enumerate(zip(available, weights)) if a and w]
    if not held:
        return [0.0] * len(weights)
    exact = [i for i in held if i not in bounded] or held[:1]
    others = [i for i in held if i not in exact]
    scale = min(available[i] / weights[i] for i in exact)
    tokens, share = scale * sum(weights[i] for i in exact), 1 - sum(weights[i] for i in others)
    for i in sorted(others, key=lambda i: available[i] / weights[i]):
        # A domain too scarce for its share is taken whole as well.
        if available[i] * share < weights[i] * tokens:
            tokens, share = tokens + available[i], share + weights[i]
    return [w * scale if i in exact else min(a, w * tokens / share) for i, (a, w) in enumerate(zip(available, weights))]


def fit_rates(scored: DataFrame, targets: dict[str, float] = TARGETS, at_most: tuple[str, ...] = AT_MOST) -> DataFrame:
    """Add ``rate``, the share of a document's expected tokens in the mixed corpus.

    ``targets`` are the domains' shares of the mix: upper bounds for those in ``at_most``, exact for all
    others.  The mixed corpus is as large as they allow without taking any document twice; see
    ``wanted_tokens`` for domains with little text or none.
    """
    size = len(DOMAINS)
    weights = [targets.get(d, 0.0) / sum(targets.values()) for d in DOMAINS]

    def totals(rate: Column) -> list[float]:
        sums = scored.agg(*(F.sum(rate * F.col("n_tokens") * F.col("domains")[i]) for i in range(size))).first()
        return [s or 0.0 for s in sums]

    available = totals(F.lit(1.0))
    wanted = wanted_tokens(available, weights, tuple(DOMAINS.index(d) for d in at_most))
    rate, reached, before = F.lit(1.0), available, [float("inf")] * size
    for _ in range(STEPS):
        # Soft probabilities may keep a target out of reach; then the totals stop moving.
        if max(abs(r - b) for r, b in zip(reached, before)) <= TOLERANCE * sum(wanted):
            break
        before = reached
        slopes = [(r - w) / a if a else 0.0 for r, w, a in zip(reached, wanted, available)]
        slope = reduce(add, (F.col("domains")[i] * s for i, s in enumerate(slopes)))
        rate = F.least(F.greatest(rate - slope, F.lit(0.0)), F.lit(1.0))
        reached = totals(rate)
    return scored.withColumn("rate", rate)


def taken() -> Column:
    """Whether a document with ``rate`` is taken: a fixed draw by its id and text."""
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id", "text_hash"), F.lit(1 << 32)) / float(1 << 32)
    return draw < F.col("rate")
