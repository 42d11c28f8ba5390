"""Profiling jobs over the combined raw rows of the landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxstat.operators import profile
from rxstat.plans.inputs import combine_landing_files
from rxstat.plans.sqlbits import LINES_SQL, is_miss, miss


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts(combine_landing_files(spark, root))


def raw_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.raw_profile(combine_landing_files(spark, root))


def raw_cost_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return profile.raw_cost_quantiles_approx(combine_landing_files(spark, root))


NULL_COUNTS_SQL = f"WITH lines AS ({LINES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {is_miss(c)}) AS BIGINT) AS missing, "
    f"CAST(COUNT(*) AS BIGINT) AS total FROM lines"
    for c in ["year_month", "region_name", "bnf_chemical_substance", "items", "nic"])

RAW_PROFILE_SQL = f"WITH lines AS ({LINES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(v) AS BIGINT) AS n, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev, "
    "MIN(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, "
    "MAX(v) AS max, (SELECT CAST(COUNT(DISTINCT "
    f"{miss('bnf_chemical_substance')}) AS BIGINT) FROM lines) AS distinct_substances "
    f"FROM (SELECT CAST(CAST({miss(c)} AS DECIMAL(30,8)) AS DOUBLE) AS v FROM lines)"
    for c in ["items", "nic"])
