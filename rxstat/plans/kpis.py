"""Dashboard-measure jobs over the staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxstat.operators import kpis
from rxstat.plans.inputs import staged_rows
from rxstat.plans.sqlbits import WITH_STAGED

# Half-width, in percentage points, of the neutral band of the efficiency gap.
EFFICIENCY_BAND = 1.0


def efficiency_gap(spark: SparkSession, root: str) -> DataFrame:
    return kpis.efficiency_gap(staged_rows(spark, root), EFFICIENCY_BAND)


def annual_yoy(spark: SparkSession, root: str) -> DataFrame:
    return kpis.annual_yoy(staged_rows(spark, root))


def monthly_mom(spark: SparkSession, root: str) -> DataFrame:
    return kpis.monthly_mom(staged_rows(spark, root))


def rolling_mean_items(spark: SparkSession, root: str) -> DataFrame:
    return kpis.rolling_mean_items(staged_rows(spark, root))


def year_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.year_kpis(staged_rows(spark, root))


def leaders(spark: SparkSession, root: str) -> DataFrame:
    return kpis.leaders(staged_rows(spark, root))


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    return kpis.seasonality(staged_rows(spark, root))


def month_year_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal patterns of national items: calendar months as rows, years as columns."""
    return kpis.month_year_matrix(staged_rows(spark, root))


def drill_down(spark: SparkSession, root: str) -> DataFrame:
    return kpis.drill_down(staged_rows(spark, root))


def cost_influencers(spark: SparkSession, root: str) -> DataFrame:
    return kpis.cost_influencers(staged_rows(spark, root))


EFFICIENCY_GAP_SQL = WITH_STAGED + (
    ", s AS (SELECT bnf_chemical_substance, CAST(SUM(items) AS DOUBLE) / (SELECT SUM(items) FROM staged) * 100 AS items_share, "
    "CAST(SUM(nic) AS DOUBLE) / (SELECT CAST(SUM(nic) AS DOUBLE) FROM staged) * 100 AS cost_share FROM staged GROUP BY 1) "
    "SELECT *, cost_share - items_share AS gap, CASE WHEN cost_share - items_share > 1.0 THEN 'Cost Burden' "
    "WHEN cost_share - items_share < -1.0 THEN 'Cost Efficient' ELSE 'Neutral' END AS label FROM s")

ANNUAL_YOY_SQL = WITH_STAGED + (
    ", y AS (SELECT 'national' AS level, CAST(NULL AS VARCHAR) AS bnf_chemical_substance, year, SUM(items) AS items, "
    "SUM(nic) AS cost FROM staged GROUP BY year UNION ALL SELECT 'drug', bnf_chemical_substance, year, SUM(items), "
    "SUM(nic) FROM staged GROUP BY 2, 3), c AS (SELECT *, CAST(cost AS DOUBLE) / NULLIF(items, 0) AS cpi FROM y) "
    "SELECT a.level, a.bnf_chemical_substance, a.year, CAST(a.items AS BIGINT) AS items, "
    "CAST(a.cost AS DECIMAL(28,2)) AS cost, a.cpi, "
    "(a.items - b.items) * 100.0 / NULLIF(b.items, 0) AS items_pct, "
    "(CAST(a.cost AS DOUBLE) - CAST(b.cost AS DOUBLE)) * 100 / NULLIF(CAST(b.cost AS DOUBLE), 0) AS cost_pct, "
    "(a.cpi - b.cpi) * 100 / NULLIF(b.cpi, 0) AS cpi_pct FROM c a LEFT JOIN c b ON a.level = b.level "
    "AND a.bnf_chemical_substance IS NOT DISTINCT FROM b.bnf_chemical_substance AND a.year = b.year + 1")

_MONTHLY = ("SELECT year_month, SUM(items) AS items, SUM(nic) AS cost, "
            "CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) - 1 AS idx "
            "FROM staged GROUP BY year_month")

MONTHLY_MOM_SQL = WITH_STAGED + (
    f", m AS ({_MONTHLY}) SELECT a.year_month, CAST(a.items AS BIGINT) AS items, CAST(a.cost AS DECIMAL(28,2)) AS cost, "
    "(a.items - b.items) * 100.0 / NULLIF(b.items, 0) AS items_mom_pct, "
    "(CAST(a.cost AS DOUBLE) - CAST(b.cost AS DOUBLE)) * 100 / NULLIF(CAST(b.cost AS DOUBLE), 0) AS cost_mom_pct, "
    "a.idx = (SELECT MAX(idx) FROM m) AS is_latest FROM m a LEFT JOIN m b ON a.idx = b.idx + 1")

ROLLING_MEAN_ITEMS_SQL = WITH_STAGED + (
    f", m AS ({_MONTHLY}) SELECT a.year_month, CAST(a.items AS BIGINT) AS items, "
    "(SELECT AVG(b.items) FROM m b WHERE b.idx BETWEEN a.idx - 2 AND a.idx) AS rolling_3m_items FROM m a")

YEAR_KPIS_SQL = WITH_STAGED + (
    ", cy AS (SELECT MAX(year) AS y FROM staged), s AS (SELECT "
    "COALESCE(SUM(CASE WHEN year = (SELECT y FROM cy) THEN items END), 0) AS ci, "
    "COALESCE(SUM(CASE WHEN year = (SELECT y FROM cy) THEN nic END), 0) AS cn, "
    "COALESCE(SUM(CASE WHEN year = (SELECT y FROM cy) - 1 THEN items END), 0) AS pi, "
    "COALESCE(SUM(CASE WHEN year = (SELECT y FROM cy) - 1 THEN nic END), 0) AS pn FROM staged) "
    "SELECT CAST((SELECT y FROM cy) AS INTEGER) AS current_year, CAST(ci AS BIGINT) AS current_items, "
    "CAST(cn AS DECIMAL(28,2)) AS current_cost, CAST(cn AS DOUBLE) / NULLIF(ci, 0) AS current_cpi, "
    "CAST(pi AS BIGINT) AS previous_items, CAST(pn AS DECIMAL(28,2)) AS previous_cost, "
    "CAST(pn AS DOUBLE) / NULLIF(pi, 0) AS previous_cpi FROM s")

LEADERS_SQL = WITH_STAGED + (
    ", d AS (SELECT bnf_chemical_substance AS name, CAST(SUM(items) AS DOUBLE) AS i, CAST(SUM(nic) AS DOUBLE) AS n "
    "FROM staged GROUP BY 1), r AS (SELECT region_name AS name, CAST(SUM(items) AS DOUBLE) AS i, "
    "SUM(CASE WHEN year = 2021 THEN items ELSE 0 END) AS i0, SUM(CASE WHEN year = 2025 THEN items ELSE 0 END) AS i1 "
    "FROM staged GROUP BY 1 HAVING COUNT(*) FILTER (WHERE year IN (2021, 2025)) > 0), "
    "c AS (SELECT name, n / NULLIF(i, 0) AS value FROM d WHERE i <> 0), "
    "g AS (SELECT name, (i1 - i0) * 100.0 / NULLIF(i0, 0) AS value FROM r WHERE i0 <> 0), "
    "a AS (SELECT 'most_items_drug' AS metric, name, i AS value FROM d UNION ALL "
    "SELECT 'highest_cost_drug', name, n FROM d UNION ALL SELECT 'highest_cpi_drug', name, value FROM c UNION ALL "
    "SELECT 'top_cpi_drugs', name, value FROM c UNION ALL SELECT 'largest_region', name, i FROM r UNION ALL "
    "SELECT 'fastest_growing_region', name, value FROM g), "
    "k AS (SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, name) AS INTEGER) AS rank, "
    "name, value FROM a) SELECT * FROM k WHERE rank <= CASE WHEN metric = 'top_cpi_drugs' THEN 10 ELSE 1 END")

SEASONALITY_SQL = WITH_STAGED + (
    ", m AS (SELECT year, CAST(substr(year_month, 6, 2) AS INTEGER) AS month, SUM(items) AS items FROM staged GROUP BY 1, 2) "
    "SELECT year, CAST(arg_min(month, (-items, month)) AS INTEGER) AS peak_month, CAST(MAX(items) AS BIGINT) AS peak_items, "
    "CAST(arg_min(month, (items, month)) AS INTEGER) AS trough_month, CAST(MIN(items) AS BIGINT) AS trough_items, "
    "CAST(COUNT(*) AS BIGINT) AS months FROM m GROUP BY year")

DRILL_DOWN_SQL = WITH_STAGED + (
    "SELECT CAST(4 - (grouping(bnf_chemical_substance) + grouping(region_name) + grouping(year) + grouping(year_month)) "
    "AS INTEGER) AS level, bnf_chemical_substance, region_name, year, year_month, CAST(SUM(items) AS BIGINT) AS items, "
    "CAST(SUM(nic) AS DECIMAL(28,2)) AS cost FROM staged GROUP BY ROLLUP (bnf_chemical_substance, region_name, year, year_month)")

COST_INFLUENCERS_SQL = WITH_STAGED + (
    ", u AS (SELECT bnf_chemical_substance, CAST(nic AS DOUBLE) / items AS u FROM staged WHERE items > 0), "
    "p AS (SELECT bnf_chemical_substance, COUNT(*) AS n, SUM(u) AS s FROM u GROUP BY 1) "
    "SELECT bnf_chemical_substance, CAST(n AS BIGINT) AS rows, s / n - ((SELECT SUM(s) FROM p) - s) / "
    "NULLIF((SELECT SUM(n) FROM p) - n, 0) AS influence FROM p")
