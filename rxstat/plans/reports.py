"""Report jobs over the staged rows: totals, trends, rankings, shares, regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxstat.operators import reports
from rxstat.plans.inputs import staged_rows
from rxstat.plans.sqlbits import WITH_STAGED, cents, half_up, whole

# Focus substance and comparison years of the parameterised reports.
FOCUS_DRUG = "Lunaxetine"
BASE_YEAR, LATEST_YEAR = 2021, 2025


def overall_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.overall_totals(staged_rows(spark, root))


def annual_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.annual_totals(staged_rows(spark, root))


def annual_mean_monthly_cost(spark: SparkSession, root: str) -> DataFrame:
    return reports.annual_mean_monthly_cost(staged_rows(spark, root))


def annual_monthly_cost_range(spark: SparkSession, root: str) -> DataFrame:
    return reports.annual_monthly_cost_range(staged_rows(spark, root))


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_totals(staged_rows(spark, root))


def monthly_cost_yoy(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_cost_yoy(staged_rows(spark, root))


def top_drugs_by_items(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_drugs_by_items(staged_rows(spark, root), 10)


def top_drugs_by_cost(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_drugs_by_cost(staged_rows(spark, root), 10)


def drug_shares(spark: SparkSession, root: str) -> DataFrame:
    return reports.drug_shares(staged_rows(spark, root))


def top_drug_annual_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_drug_annual_trend(staged_rows(spark, root), 5)


def region_annual(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_annual(staged_rows(spark, root))


def region_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_change(staged_rows(spark, root), BASE_YEAR, LATEST_YEAR)


def region_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_monthly(staged_rows(spark, root))


def drug_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.drug_summary(staged_rows(spark, root), FOCUS_DRUG)


def drug_annual(spark: SparkSession, root: str) -> DataFrame:
    return reports.drug_annual(staged_rows(spark, root), FOCUS_DRUG)


def drug_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.drug_monthly(staged_rows(spark, root), FOCUS_DRUG)


def drug_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.drug_by_region(staged_rows(spark, root), FOCUS_DRUG)


def drug_cost_vs_average(spark: SparkSession, root: str) -> DataFrame:
    return reports.drug_cost_vs_average(staged_rows(spark, root), 10)


def _m(ratio_name: str = "mean_cost_per_item", items: str = "SUM(items)", nic: str = "SUM(nic)") -> str:
    return (f"CAST({items} AS BIGINT) AS total_items, CAST({nic} AS DECIMAL(28,2)) AS total_cost_gbp, "
            f"{half_up(cents(nic), whole(items) + ' * 100', 2)} AS {ratio_name}")


OVERALL_TOTALS_SQL = WITH_STAGED + f"SELECT {_m('overall_mean_cost_per_item')} FROM staged"

ANNUAL_TOTALS_SQL = WITH_STAGED + f"SELECT year, {_m()} FROM staged GROUP BY year"

ANNUAL_MEAN_MONTHLY_COST_SQL = WITH_STAGED + (
    f"SELECT year, {half_up(cents('SUM(nic)'), 'COUNT(DISTINCT year_month) * 100', 2)} "
    "AS mean_monthly_cost_gbp FROM staged GROUP BY year")

ANNUAL_MONTHLY_COST_RANGE_SQL = WITH_STAGED + (
    "SELECT year, CAST(MIN(cost) AS DECIMAL(28,2)) AS min_monthly_cost, "
    "CAST(MAX(cost) AS DECIMAL(28,2)) AS max_monthly_cost, "
    f"{half_up(cents('SUM(cost)'), 'COUNT(*) * 100', 2)} AS mean_monthly_cost "
    "FROM (SELECT year, year_month, SUM(nic) AS cost FROM staged GROUP BY 1, 2) m GROUP BY year")

MONTHLY_TOTALS_SQL = WITH_STAGED + (
    "SELECT year_month, year, monthname(strptime(year_month, '%Y-%m')) AS month_name, "
    f"{_m()} FROM staged GROUP BY year_month, year")

MONTHLY_COST_YOY_SQL = WITH_STAGED + (
    "SELECT m.year_month, CAST(m.cost AS DECIMAL(28,2)) AS current_cost, "
    "CAST(p.cost AS DECIMAL(28,2)) AS prior_year_cost, "
    "CAST(m.cost - p.cost AS DECIMAL(28,2)) AS cost_change, "
    f"{half_up(cents('m.cost - p.cost') + ' * 100', cents('p.cost'), 1)} AS pct_change "
    "FROM (SELECT year_month, SUM(nic) AS cost FROM staged GROUP BY 1) m "
    "LEFT JOIN (SELECT strftime(strptime(year_month, '%Y-%m') + INTERVAL 12 MONTH, '%Y-%m') AS year_month, "
    "SUM(nic) AS cost FROM staged GROUP BY 1) p ON m.year_month = p.year_month")

_BY_DRUG = f"SELECT bnf_chemical_substance, {_m()} FROM staged GROUP BY bnf_chemical_substance"

TOP_DRUGS_BY_ITEMS_SQL = WITH_STAGED + (
    f"SELECT * FROM ({_BY_DRUG}) ORDER BY total_items DESC, bnf_chemical_substance LIMIT 10")

TOP_DRUGS_BY_COST_SQL = WITH_STAGED + (
    f"SELECT * FROM ({_BY_DRUG}) ORDER BY total_cost_gbp DESC, bnf_chemical_substance LIMIT 10")

DRUG_SHARES_SQL = WITH_STAGED + (
    f"SELECT bnf_chemical_substance, {_m()}, "
    f"{half_up(whole('SUM(items)') + ' * 100', '(SELECT CAST(SUM(items) AS HUGEINT) FROM staged)', 2)} "
    "AS pct_of_total_items, "
    f"{half_up(cents('SUM(nic)') + ' * 100', '(SELECT CAST(SUM(nic) * 100 AS HUGEINT) FROM staged)', 2)} "
    "AS pct_of_total_cost FROM staged GROUP BY bnf_chemical_substance")

TOP_DRUG_ANNUAL_TREND_SQL = WITH_STAGED + (
    "SELECT year, bnf_chemical_substance, CAST(SUM(items) AS BIGINT) AS total_items, "
    "CAST(SUM(nic) AS DECIMAL(28,2)) AS total_cost_gbp FROM staged WHERE bnf_chemical_substance IN "
    "(SELECT bnf_chemical_substance FROM staged GROUP BY 1 ORDER BY SUM(items) DESC, 1 LIMIT 5) "
    "GROUP BY year, bnf_chemical_substance")

REGION_ANNUAL_SQL = WITH_STAGED + f"SELECT region_name, year, {_m()} FROM staged GROUP BY 1, 2"

REGION_CHANGE_SQL = WITH_STAGED + (
    f"SELECT region_name, CAST(i0 AS BIGINT) AS items_{BASE_YEAR}, CAST(i1 AS BIGINT) AS items_{LATEST_YEAR}, "
    f"{half_up(whole('i1 - i0') + ' * 100', whole('i0'), 1)} AS items_pct_change, "
    f"CAST(c0 AS DECIMAL(28,2)) AS cost_{BASE_YEAR}, CAST(c1 AS DECIMAL(28,2)) AS cost_{LATEST_YEAR}, "
    f"{half_up(cents('c1 - c0') + ' * 100', cents('c0'), 1)} AS cost_pct_change FROM ("
    f"SELECT region_name, SUM(CASE WHEN year = {BASE_YEAR} THEN items ELSE 0 END) AS i0, "
    f"SUM(CASE WHEN year = {LATEST_YEAR} THEN items ELSE 0 END) AS i1, "
    f"SUM(CASE WHEN year = {BASE_YEAR} THEN nic ELSE 0 END) AS c0, "
    f"SUM(CASE WHEN year = {LATEST_YEAR} THEN nic ELSE 0 END) AS c1 "
    f"FROM staged WHERE year IN ({BASE_YEAR}, {LATEST_YEAR}) GROUP BY region_name) s")

REGION_MONTHLY_SQL = WITH_STAGED + (
    f"SELECT year_month, year, region_name, {_m()} FROM staged GROUP BY 1, 2, 3")

_FOCUS = f"bnf_chemical_substance = '{FOCUS_DRUG}'"

DRUG_SUMMARY_SQL = WITH_STAGED + (
    f"SELECT MAX(CASE WHEN {_FOCUS} THEN bnf_chemical_substance END) AS bnf_chemical_substance, "
    + _m(items=f"SUM(CASE WHEN {_FOCUS} THEN items END)", nic=f"SUM(CASE WHEN {_FOCUS} THEN nic END)")
    + f", {half_up(whole(f'SUM(CASE WHEN {_FOCUS} THEN items END)') + ' * 100', whole('SUM(items)'), 2)} "
    "AS pct_of_total_items, "
    f"{half_up(cents(f'SUM(CASE WHEN {_FOCUS} THEN nic END)') + ' * 100', cents('SUM(nic)'), 2)} "
    "AS pct_of_total_cost FROM staged")

DRUG_ANNUAL_SQL = WITH_STAGED + f"SELECT year, {_m()} FROM staged WHERE {_FOCUS} GROUP BY year"

DRUG_MONTHLY_SQL = WITH_STAGED + f"SELECT year_month, {_m()} FROM staged WHERE {_FOCUS} GROUP BY 1"

DRUG_BY_REGION_SQL = WITH_STAGED + f"SELECT region_name, {_m()} FROM staged WHERE {_FOCUS} GROUP BY 1"

DRUG_COST_VS_AVERAGE_SQL = WITH_STAGED + (
    "SELECT bnf_chemical_substance, total_items, total_cost_gbp, mean_cost_per_item, "
    "round((CAST(total_cost_gbp AS DOUBLE) / total_items) / "
    "((SELECT CAST(SUM(nic) AS DOUBLE) FROM staged) / (SELECT SUM(items) FROM staged)) * 100 - 100, 1) "
    f"AS pct_above_below_national_avg FROM ({_BY_DRUG}) "
    "ORDER BY total_items DESC, bnf_chemical_substance LIMIT 10")
