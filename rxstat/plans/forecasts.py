"""Jobs over the stored forecast table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxstat.operators import forecast_reports as fr
from rxstat.sources.tables import FORECAST_STORE, read_table


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FORECAST_STORE)


def forecast_full(spark: SparkSession, root: str) -> DataFrame:
    return fr.forecast_full(_store(spark, root))


def forecast_forward(spark: SparkSession, root: str) -> DataFrame:
    return fr.forecast_forward(_store(spark, root))


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    return fr.forecast_summary(_store(spark, root))


def forecast_fit_error(spark: SparkSession, root: str) -> DataFrame:
    return fr.forecast_fit_error(_store(spark, root))


def forecast_report(spark: SparkSession, root: str) -> DataFrame:
    return fr.forecast_report(_store(spark, root))


def forecast_vs_current(spark: SparkSession, root: str) -> DataFrame:
    return fr.forecast_vs_current(_store(spark, root))


FORECAST_FULL_SQL = """
SELECT year_month, actual_items, CAST(round(actual_nic, 2) AS DECIMAL(15,2)) AS actual_nic,
       CAST(round(actual_cpi, 4) AS DECIMAL(10,4)) AS actual_cpi,
       CAST(round(items_forecast, 0) AS DECIMAL(15,0)) AS items_forecast,
       CAST(round(nic_forecast, 2) AS DECIMAL(15,2)) AS nic_forecast,
       CAST(round(cpi_forecast, 4) AS DECIMAL(10,4)) AS cpi_forecast, is_forecast
FROM forecast_store
"""

FORECAST_FORWARD_SQL = """
SELECT year_month,
       CAST(round(items_forecast, 0) AS DECIMAL(15,0)) AS items_forecast,
       CAST(round(items_lower, 0) AS DECIMAL(15,0)) AS items_lower_80,
       CAST(round(items_upper, 0) AS DECIMAL(15,0)) AS items_upper_80,
       CAST(round(nic_forecast, 2) AS DECIMAL(15,2)) AS nic_forecast,
       CAST(round(nic_lower, 2) AS DECIMAL(15,2)) AS nic_lower_80,
       CAST(round(nic_upper, 2) AS DECIMAL(15,2)) AS nic_upper_80,
       CAST(round(cpi_forecast, 4) AS DECIMAL(10,4)) AS cpi_forecast,
       CAST(round(cpi_lower, 4) AS DECIMAL(10,4)) AS cpi_lower_80,
       CAST(round(cpi_upper, 4) AS DECIMAL(10,4)) AS cpi_upper_80
FROM forecast_store WHERE is_forecast
"""

FORECAST_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS forecast_months,
       CAST(round(SUM(items_forecast), 0) AS DECIMAL(25,0)) AS total_forecast_items,
       CAST(round(SUM(nic_forecast), 2) AS DECIMAL(25,2)) AS total_forecast_nic,
       CASE WHEN SUM(items_forecast) <> 0 THEN
         sign(SUM(nic_forecast)) * sign(SUM(items_forecast)) *
         ((2 * abs(CAST(SUM(nic_forecast) * 100 AS HUGEINT)) * 10000 + abs(CAST(SUM(items_forecast) * 100 AS HUGEINT)))
          // (2 * abs(CAST(SUM(items_forecast) * 100 AS HUGEINT)))) / 10000.0 END AS avg_forecast_cpi
FROM forecast_store WHERE is_forecast
"""

FORECAST_FIT_ERROR_SQL = """
SELECT year_month, actual_items, CAST(round(items_forecast, 0) AS DECIMAL(15,0)) AS fitted_items,
       round(abs(actual_items - CAST(items_forecast AS DOUBLE)) / NULLIF(actual_items, 0) * 100, 2) AS items_abs_pct_error,
       CAST(round(actual_nic, 2) AS DECIMAL(15,2)) AS actual_nic,
       CAST(round(nic_forecast, 2) AS DECIMAL(15,2)) AS fitted_nic,
       round(abs(CAST(actual_nic AS DOUBLE) - CAST(nic_forecast AS DOUBLE)) / NULLIF(CAST(actual_nic AS DOUBLE), 0) * 100, 2)
         AS nic_abs_pct_error
FROM forecast_store WHERE NOT is_forecast AND actual_items IS NOT NULL
"""

FORECAST_REPORT_SQL = """
SELECT year_month, CAST(items_forecast AS DOUBLE) / 1e6 AS items_m, CAST(items_lower AS DOUBLE) / 1e6 AS items_lower_m,
       CAST(items_upper AS DOUBLE) / 1e6 AS items_upper_m, CAST(nic_forecast AS DOUBLE) / 1e6 AS nic_m,
       CAST(nic_lower AS DOUBLE) / 1e6 AS nic_lower_m, CAST(cpi_forecast AS DOUBLE) AS cpi
FROM forecast_store WHERE is_forecast
UNION ALL
SELECT 'TOTAL/AVG', CAST(SUM(items_forecast) AS DOUBLE) / 1e6, NULL, NULL, CAST(SUM(nic_forecast) AS DOUBLE) / 1e6, NULL,
       CAST(SUM(nic_forecast) AS DOUBLE) / NULLIF(CAST(SUM(items_forecast) AS DOUBLE), 0)
FROM forecast_store WHERE is_forecast
"""

FORECAST_VS_CURRENT_SQL = """
WITH ly AS (SELECT MAX(CAST(substr(year_month, 1, 4) AS INTEGER)) AS y FROM forecast_store WHERE actual_items IS NOT NULL),
s AS (SELECT SUM(CASE WHEN CAST(substr(year_month, 1, 4) AS INTEGER) = (SELECT y FROM ly) THEN actual_items END) AS ci,
             SUM(CASE WHEN CAST(substr(year_month, 1, 4) AS INTEGER) = (SELECT y FROM ly) THEN actual_nic END) AS cn,
             SUM(CASE WHEN is_forecast THEN items_forecast END) AS fi,
             SUM(CASE WHEN is_forecast THEN nic_forecast END) AS fn FROM forecast_store),
l AS (SELECT 'items' AS measure, CAST(ci AS DOUBLE) AS cur, CAST(fi AS DOUBLE) AS fc FROM s
      UNION ALL SELECT 'nic', CAST(cn AS DOUBLE), CAST(fn AS DOUBLE) FROM s
      UNION ALL SELECT 'cpi', CAST(cn AS DOUBLE) / NULLIF(CAST(ci AS DOUBLE), 0), CAST(fn AS DOUBLE) / NULLIF(CAST(fi AS DOUBLE), 0) FROM s)
SELECT measure, cur AS current_value, fc AS forecast_value, round((fc - cur) / NULLIF(cur, 0) * 100, 1) AS pct_change,
       CASE WHEN fc > cur THEN 'Increase' WHEN fc < cur THEN 'Decrease' ELSE 'No change' END AS direction
FROM l
"""
