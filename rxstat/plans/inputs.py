"""Shared inputs of the jobs: combined landing rows, staged rows, explore rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxstat.operators import staging
from rxstat.plans.sqlbits import LINES_SQL, WITH_EXPLORE, WITH_STAGED, is_miss, strip
from rxstat.session import new_run_dir
from rxstat.sources import landing
from rxstat.sources.tables import FORMULARY, LANDING_FILES, RAW_ROWS, read_table


def written(table: DataFrame, job: str, *partition_by: str) -> DataFrame:
    """Write the table of ``job`` to a new folder below the shared one, and read it back."""
    path = f"{new_run_dir(table.sparkSession, job)}/table"
    table.write.partitionBy(*partition_by).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


def landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Header-matched rows of readable landing files (copies not yet removed)."""
    return landing.landing_rows(read_table(spark, root, RAW_ROWS),
                                read_table(spark, root, LANDING_FILES))


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """The staged table: month x region x substance sums of allow-listed rows."""
    return staging.stage(landing_rows(spark, root), read_table(spark, root, FORMULARY))


def explore_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exploratory rows: allow-listed sums with text kept exactly as written."""
    return staging.explore_rows(landing_rows(spark, root), read_table(spark, root, FORMULARY))


def combine_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """All landing files combined into one raw table of the five required fields, which is also written."""
    return written(landing.combine_landing_files(read_table(spark, root, RAW_ROWS), read_table(spark, root, LANDING_FILES)),
                   "combine_landing_files")


def audit_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: read or failed, data rows, missing required columns."""
    return landing.audit_landing_files(read_table(spark, root, RAW_ROWS),
                                       read_table(spark, root, LANDING_FILES))


def stage_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """The staged table, written in one folder per year."""
    return written(staged_rows(spark, root), "stage_prescriptions", "year")


def explore_summary(spark: SparkSession, root: str) -> DataFrame:
    return explore_rows(spark, root)


def stage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of staging: loaded, dropped, filtered out, kept and staged."""
    return staging.stage_audit(landing_rows(spark, root), read_table(spark, root, FORMULARY))


def staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of the raw rows staging removes, with the reason; the table is also written."""
    return written(staging.staging_rejects(landing_rows(spark, root), read_table(spark, root, FORMULARY)), "staging_rejects")


COMBINE_LANDING_FILES_SQL = LINES_SQL

STAGE_PRESCRIPTIONS_SQL = WITH_STAGED + "SELECT * FROM staged"

EXPLORE_SUMMARY_SQL = WITH_EXPLORE + "SELECT * FROM explore"

AUDIT_LANDING_FILES_SQL = """
SELECT f.path,
       regexp_replace(regexp_replace(string_split(f.path, '/')[-1], '^PCA_', ''), '\\.csv$', '') AS year_month,
       CASE WHEN f.size_bytes > 0 AND list_has_any(f.header, ['YEAR_MONTH','REGION_NAME','BNF_CHEMICAL_SUBSTANCE','ITEMS','NIC'])
            THEN 'read' ELSE 'failed' END AS status,
       CAST(CASE WHEN f.size_bytes > 0 AND list_has_any(f.header, ['YEAR_MONTH','REGION_NAME','BNF_CHEMICAL_SUBSTANCE','ITEMS','NIC'])
            THEN COALESCE(c.n, 0) ELSE 0 END AS BIGINT) AS row_count,
       list_filter(['YEAR_MONTH','REGION_NAME','BNF_CHEMICAL_SUBSTANCE','ITEMS','NIC'],
                   lambda x: NOT list_contains(f.header, x)) AS missing_columns
FROM landing_files f
LEFT JOIN (SELECT path, COUNT(DISTINCT line_no) AS n FROM pca_rows GROUP BY path) c ON f.path = c.path
"""

_FLAGGED = (
    f"WITH lines AS ({LINES_SQL}), f AS (SELECT path, line_no, "
    "[" + ", ".join(f"CASE WHEN {is_miss(c)} THEN '{c}' END" for c in
                    ["year_month", "region_name", "bnf_chemical_substance", "items", "nic"]) + "] AS m, "
    f"{strip('bnf_chemical_substance')} AS s FROM lines), "
    "g AS (SELECT path, line_no, list_filter(m, lambda x: x IS NOT NULL) AS missing_columns, "
    "s IN (SELECT bnf_chemical_substance FROM formulary) AS listed, s FROM f) ")

STAGING_REJECTS_SQL = _FLAGGED + (
    "SELECT path, line_no, CASE WHEN len(missing_columns) > 0 THEN 'missing' ELSE 'not_listed' END AS reason, "
    "missing_columns FROM g WHERE len(missing_columns) > 0 OR NOT listed")

STAGE_AUDIT_SQL = _FLAGGED.replace("WITH lines AS", "WITH lines0 AS", 1).replace(
    "), f AS (", "), lines AS (SELECT * FROM lines0), f AS (", 1) + (
    f", st AS (SELECT COUNT(*) AS n FROM ({WITH_STAGED.replace('WITH ', 'WITH ', 1)} SELECT * FROM staged)) "
    "SELECT CAST(COUNT(*) AS BIGINT) AS rows_loaded, "
    "CAST(COUNT(*) FILTER (WHERE len(missing_columns) > 0) AS BIGINT) AS rows_dropped, "
    "CAST(COUNT(*) FILTER (WHERE len(missing_columns) = 0 AND NOT listed) AS BIGINT) AS rows_filtered, "
    "CAST(COUNT(*) FILTER (WHERE len(missing_columns) = 0 AND listed) AS BIGINT) AS rows_kept, "
    "CAST((SELECT n FROM st) AS BIGINT) AS staged_rows, "
    "CAST(COUNT(DISTINCT CASE WHEN len(missing_columns) = 0 AND listed THEN s END) AS BIGINT) AS distinct_drugs FROM g")
