"""Profiles of the combined raw rows: missing counts, numeric summaries, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxstat.functions.numeric import parse_number
from rxstat.functions.text import REQUIRED_FIELDS, is_missing, present, strip_ws
from rxstat.operators.quantiles import exact_quantiles


def null_counts(combined: DataFrame) -> DataFrame:
    """Missing values per required field (NULL or a missing token) and the row total."""
    counts = combined.agg(F.count(F.lit(1)).alias("total"),
                          *[F.count_if(is_missing(c)).alias(c) for c in REQUIRED_FIELDS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in REQUIRED_FIELDS)
    return counts.select(F.expr(f"stack({len(REQUIRED_FIELDS)}, {pairs}) AS (column_name, missing)"),
                         "total").select("column_name", F.col("missing").cast("bigint"),
                                         F.col("total").cast("bigint"))


def raw_profile(combined: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of items and NIC.

    Quartiles come from :func:`exact_quantiles`, which ranks distinct values
    across range-partitioned chunks instead of gathering a column in one task.
    """
    long = combined.select(
        present("bnf_chemical_substance").alias("_substance"),
        F.expr("stack(2, 'items', items, 'nic', nic) AS (column_name, text)"))
    distinct_subst = combined.select(
        F.count_distinct(present("bnf_chemical_substance"))).scalar()
    values = long.select("column_name", parse_number(present("text")).cast("double").alias("v"))
    moments = values.groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quartiles = exact_quantiles(values, ["column_name"], "v", [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    stats = moments.join(quartiles, "column_name", "left")
    return stats.select("column_name", F.col("n").cast("bigint"), "mean", "stddev", "min", "q1",
                        "median", "q3", "max", distinct_subst.cast("bigint").alias("distinct_substances"))


def raw_cost_quantiles_approx(combined: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row NIC per stripped substance.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a substance holding a large share of rows costs no more
    memory than any other.  Each returned value occurs in its group, with
    rank error at most ``n / accuracy``.
    """
    rows = combined.select(strip_ws(present("bnf_chemical_substance")).alias("bnf_chemical_substance"),
                           parse_number(present("nic")).cast("double").alias("nic"))
    rows = rows.where(F.col("bnf_chemical_substance").isNotNull() & F.col("nic").isNotNull())
    q = rows.groupBy("bnf_chemical_substance").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("nic", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("bnf_chemical_substance", F.col("n").cast("bigint"),
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
