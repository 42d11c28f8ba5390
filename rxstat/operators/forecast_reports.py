"""Reports over a stored forecast table (actuals, forecasts and 80% bounds per month)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxstat.functions.numeric import fdiv, pct_change, sql_round


def _dec(c: str, places: int, precision: int) -> F.Column:
    return F.round(F.col(c), places).cast(DecimalType(precision, places))


def forecast_full(fc: DataFrame) -> DataFrame:
    """Every month with actuals and point forecasts, rounded for display."""
    return fc.select(
        "year_month", F.col("actual_items").cast("bigint").alias("actual_items"),
        _dec("actual_nic", 2, 15).alias("actual_nic"), _dec("actual_cpi", 4, 10).alias("actual_cpi"),
        _dec("items_forecast", 0, 15).alias("items_forecast"),
        _dec("nic_forecast", 2, 15).alias("nic_forecast"),
        _dec("cpi_forecast", 4, 10).alias("cpi_forecast"), "is_forecast")


def forecast_forward(fc: DataFrame) -> DataFrame:
    """Future months with point forecasts and 80% interval bounds."""
    cols = []
    for m, places, precision in [("items", 0, 15), ("nic", 2, 15), ("cpi", 4, 10)]:
        cols += [_dec(f"{m}_forecast", places, precision).alias(f"{m}_forecast"),
                 _dec(f"{m}_lower", places, precision).alias(f"{m}_lower_80"),
                 _dec(f"{m}_upper", places, precision).alias(f"{m}_upper_80")]
    return fc.where(F.col("is_forecast")).select("year_month", *cols)


def forecast_summary(fc: DataFrame) -> DataFrame:
    """Months, items, cost and implied cost per item over the forecast horizon."""
    sums = fc.where(F.col("is_forecast")).agg(
        F.count(F.lit(1)).alias("forecast_months"),
        F.sum("items_forecast").alias("_i"), F.sum("nic_forecast").alias("_n"))
    return sums.select(
        F.col("forecast_months").cast("bigint"),
        F.round("_i", 0).cast(DecimalType(25, 0)).alias("total_forecast_items"),
        F.round("_n", 2).cast(DecimalType(25, 2)).alias("total_forecast_nic"),
        sql_round(F.try_divide(F.col("_n").cast("decimal(30,2)"), F.col("_i").cast("decimal(30,2)")), 4)
         .alias("avg_forecast_cpi"))


def forecast_fit_error(fc: DataFrame) -> DataFrame:
    """In-sample fit: fitted against actual items and cost with absolute percent errors."""
    hist = fc.where(~F.col("is_forecast") & F.col("actual_items").isNotNull())

    def ape(actual: str, fitted: str) -> F.Column:
        a = F.col(actual).cast("decimal(20,4)")
        return sql_round(F.try_divide(F.abs(a - F.col(fitted).cast("decimal(20,4)")) * 100, a), 2)

    return hist.select(
        "year_month", F.col("actual_items").cast("bigint"),
        _dec("items_forecast", 0, 15).alias("fitted_items"),
        ape("actual_items", "items_forecast").alias("items_abs_pct_error"),
        _dec("actual_nic", 2, 15).alias("actual_nic"),
        _dec("nic_forecast", 2, 15).alias("fitted_nic"),
        ape("actual_nic", "nic_forecast").alias("nic_abs_pct_error"))


def forecast_report(fc: DataFrame) -> DataFrame:
    """Future months in millions with bounds, plus a TOTAL/AVG row (ratio of sums)."""
    fut = fc.where(F.col("is_forecast"))
    million = F.lit(1e6)
    rows = fut.select(
        "year_month",
        (F.col("items_forecast").cast("double") / million).alias("items_m"),
        (F.col("items_lower").cast("double") / million).alias("items_lower_m"),
        (F.col("items_upper").cast("double") / million).alias("items_upper_m"),
        (F.col("nic_forecast").cast("double") / million).alias("nic_m"),
        (F.col("nic_lower").cast("double") / million).alias("nic_lower_m"),
        F.col("cpi_forecast").cast("double").alias("cpi"))
    total = fut.agg(F.sum("items_forecast").alias("_i"), F.sum("nic_forecast").alias("_n")).select(
        F.lit("TOTAL/AVG").alias("year_month"),
        (F.col("_i").cast("double") / million).alias("items_m"),
        F.lit(None).cast("double").alias("items_lower_m"),
        F.lit(None).cast("double").alias("items_upper_m"),
        (F.col("_n").cast("double") / million).alias("nic_m"),
        F.lit(None).cast("double").alias("nic_lower_m"),
        fdiv(F.col("_n"), F.col("_i")).alias("cpi"))
    return rows.unionByName(total)


def forecast_vs_current(fc: DataFrame) -> DataFrame:
    """Forecast horizon totals against the last actual year, with direction."""
    last_year = (fc.where(F.col("actual_items").isNotNull())
                 .select(F.max(F.substring("year_month", 1, 4).cast("int"))).scalar())
    in_last = F.substring("year_month", 1, 4).cast("int") == last_year
    sums = fc.agg(
        F.sum(F.when(in_last, F.col("actual_items"))).alias("ci"),
        F.sum(F.when(in_last, F.col("actual_nic"))).alias("cn"),
        F.sum(F.when(F.col("is_forecast"), F.col("items_forecast"))).alias("fi"),
        F.sum(F.when(F.col("is_forecast"), F.col("nic_forecast"))).alias("fn"))
    d = DecimalType(30, 4)
    wide = DecimalType(38, 12)

    def entry(name: str, cur: F.Column, fcv: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("measure"), cur.cast(wide).alias("cur"),
                        fcv.cast(wide).alias("fc"))

    long = sums.select(F.explode(F.array(
        entry("items", F.col("ci"), F.col("fi")),
        entry("nic", F.col("cn"), F.col("fn")),
        entry("cpi", F.try_divide(F.col("cn").cast(d), F.col("ci").cast(d)),
              F.try_divide(F.col("fn").cast(d), F.col("fi").cast(d))),
    )).alias("m")).select("m.*")
    diff = F.col("fc") - F.col("cur")
    return long.select(
        F.col("measure"), F.col("cur").cast("double").alias("current_value"),
        F.col("fc").cast("double").alias("forecast_value"),
        sql_round(pct_change(F.col("fc"), F.col("cur"), DecimalType(30, 12)), 1).alias("pct_change"),
        F.when(diff > 0, "Increase").when(diff < 0, "Decrease").otherwise("No change").alias("direction"))
