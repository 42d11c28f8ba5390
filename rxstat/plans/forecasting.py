"""Forecasting jobs: national and per region-and-substance series, folds, backtests, the forecast table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstat.operators import forecast_reports
from rxstat.operators import calibration
from rxstat.operators import forecasting as fc
from rxstat.plans.inputs import staged_rows, written
from rxstat.plans.sqlbits import WITH_STAGED
from rxstat.session import checkpointed, new_run_dir
from rxstat.sources.tables import FORECAST_STORE, read_table

# Model configuration: one slope change at the start of 2022, a 12-month horizon,
# and rolling-origin folds of 730 initial, 180 period and 180 horizon days.
CHANGEPOINT = "2022-01-01"
PERIODS = 12
INITIAL_DAYS, PERIOD_DAYS, HORIZON_DAYS = 730, 180, 180
SERIES_KEYS = ("region_name", "bnf_chemical_substance")
# History window of the stored forecast built by the seasonal baseline.
HISTORY_START, HISTORY_END = "2021-01-01", "2025-12-01"
TABLE_COLUMNS = ["year_month", "actual_items", "actual_nic", "actual_cpi", "items_forecast", "items_lower",
                 "items_upper", "nic_forecast", "nic_lower", "nic_upper", "cpi_forecast", "cpi_lower",
                 "cpi_upper", "is_forecast"]


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return fc.monthly_series(staged_rows(spark, root))


def national_series(spark: SparkSession, root: str) -> DataFrame:
    """The monthly series, written once: its users read it several times, the raw rows only once."""
    return checkpointed(monthly_series(spark, root))


def _folds(series: DataFrame, keys=()) -> DataFrame:
    return fc.cv_folds(series, keys, INITIAL_DAYS, PERIOD_DAYS, HORIZON_DAYS)


def cv_folds(spark: SparkSession, root: str) -> DataFrame:
    return _folds(national_series(spark, root))


def backtest_mape(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-horizon MAPE of the seasonal-naive baseline over the national folds."""
    series = national_series(spark, root)
    preds = fc.naive_backtest(series, _folds(series), (), HORIZON_DAYS)
    return fc.horizon_mape(preds)


def forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """The 14-column table assembled from seasonal-naive predictions, which is also written."""
    series = national_series(spark, root)
    return written(fc.forecast_table(series, fc.seasonal_naive(series, (), PERIODS)), "forecast_table")


def _fitted_table(series: DataFrame) -> DataFrame:
    return fc.forecast_table(series, fc.fit_forecast(series, (), PERIODS, CHANGEPOINT, clip=False))


def forecast_run_report(spark: SparkSession, root: str) -> DataFrame:
    """The coming 12 months in millions, their total, and each model's cross-validated error.

    The full forecast table is written to a new folder below the shared one.
    """
    series = national_series(spark, root)
    path = new_run_dir(spark, "forecast_run_report") + "/forecast"
    _fitted_table(series).write.parquet(path)
    errors = checkpointed(fc.horizon_mape(fc.fit_backtest(series, _folds(series), (), HORIZON_DAYS, CHANGEPOINT)))
    report = forecast_reports.forecast_report(spark.read.parquet(path))
    total = F.col("year_month") == "TOTAL/AVG"
    return report.select("*", *(F.when(total, errors.where(F.col("measure") == m).select(
        F.max(F.nanvl("mape", F.lit(None).cast("double")))).scalar()).alias(f"{m}_mape") for m in fc.MEASURES))


def score_stored_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How well the stored forecast met the months that have landed since."""
    return fc.score_forecast(read_table(spark, root, FORECAST_STORE), monthly_series(spark, root))


def forecast_national(spark: SparkSession, root: str) -> DataFrame:
    """Trend-and-seasonality forecasts of national items, cost and cost per item, 12 months ahead."""
    series = national_series(spark, root)
    return _fitted_table(series)


def backtest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Refit the national models per fold; horizon-wise and plain MAPE per measure, with fold count."""
    series = national_series(spark, root)
    folds = _folds(series)
    preds = fc.fit_backtest(series, folds, (), HORIZON_DAYS, CHANGEPOINT)
    mape = fc.horizon_mape(preds)
    return mape.withColumn("folds", F.lit(folds.select(F.count(F.lit(1))).scalar()))


def region_drug_series(spark: SparkSession, root: str) -> DataFrame:
    return fc.monthly_series(staged_rows(spark, root), SERIES_KEYS)


def region_drug_forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """The forecast table of every region and substance, written below the shared folder and read back."""
    fitted = fc.fit_forecast(region_drug_series(spark, root), SERIES_KEYS, PERIODS, CHANGEPOINT, clip=False)
    path = new_run_dir(spark, "region_drug_forecast_table") + "/forecast"
    fc.series_forecast_table(fitted, SERIES_KEYS).write.parquet(path)
    return spark.read.parquet(path)


def region_drug_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Every region-and-substance series forecast in parallel, with 80% bounds and a status."""
    return fc.fit_forecast(region_drug_series(spark, root), SERIES_KEYS, PERIODS, CHANGEPOINT)


def region_drug_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-origin backtest of every region-and-substance series; MAPE per series and measure."""
    series = checkpointed(region_drug_series(spark, root))
    folds = _folds(series, SERIES_KEYS)
    preds = fc.fit_backtest(series, folds, SERIES_KEYS, HORIZON_DAYS, CHANGEPOINT)
    return fc.horizon_mape(preds, SERIES_KEYS)


def baseline_forecast_table(staged: DataFrame) -> DataFrame:
    """Seasonal-naive forecast table over the history window, cost per item unrounded before display."""
    # The table reads the series several times; written once, the raw rows are staged once.
    series = checkpointed(fc.monthly_series(staged, (), None).where(F.col("ds").between(HISTORY_START, HISTORY_END)))
    return fc.forecast_table(series, fc.seasonal_naive(series, (), PERIODS))


def store_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Insert a new forecast table into a copy of the stored one, adding only absent months.

    The counts of inserted and skipped months are left in the table ``load_report`` beside it.
    """
    stored = read_table(spark, root, FORECAST_STORE)
    run = new_run_dir(spark, "store_forecast")
    target = f"{run}/forecast"
    stored.write.mode("errorifexists").parquet(target)
    incoming = checkpointed(baseline_forecast_table(staged_rows(spark, root)))
    if incoming.isEmpty():
        return spark.read.parquet(target).select(*TABLE_COLUMNS)
    fresh = checkpointed(fc.insert_absent_months(incoming, spark.read.parquet(target)))
    fresh.select(*stored.columns).write.mode("append").parquet(target)
    inserted = fresh.count()
    spark.createDataFrame([(inserted, incoming.count() - inserted)], "months_inserted long, months_skipped long") \
        .write.parquet(f"{run}/load_report")
    return spark.read.parquet(target).select(*TABLE_COLUMNS)


MONTHLY_SERIES_SQL = WITH_STAGED + (
    ", m AS (SELECT CAST(strptime(year_month, '%Y-%m') AS DATE) AS ds, SUM(items) AS items, SUM(nic) AS nic "
    "FROM staged GROUP BY year_month) "
    "SELECT 'items' AS measure, ds, CAST(items AS DOUBLE) AS y FROM m UNION ALL "
    "SELECT 'nic', ds, CAST(nic AS DOUBLE) FROM m UNION ALL "
    "SELECT 'cpi', ds, CAST(round_even(CAST(nic AS DECIMAL(38,10)) / NULLIF(items, 0), 4) AS DOUBLE) FROM m")


def forecast_accuracy_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Trend model against the seasonal-naive baseline: MAPE per measure and months ahead."""
    series = national_series(spark, root)
    folds = _folds(series)
    return fc.accuracy_by_horizon({
        "trend": fc.fit_backtest(series, folds, (), HORIZON_DAYS, CHANGEPOINT)
                   .select("measure", "cutoff", "ds", "y", "yhat"),
        "seasonal_naive": fc.naive_backtest(series, folds, (), HORIZON_DAYS),
    })


def calibrated_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of every region and substance with bounds from past errors, at each fold's cutoff and now.

    The coverage measured on months after the cutoffs is written beside the forecasts.
    """
    staged = checkpointed(staged_rows(spark, root))
    series = fc.monthly_series(staged, SERIES_KEYS, cpi_places=None)
    cutoffs = _folds(fc.monthly_series(staged)).select("cutoff").union(series.select(F.max("ds")))
    run = new_run_dir(spark, "calibrated_forecasts")
    calibration.calibrated_forecasts(series, checkpointed(cutoffs.where("cutoff is not null")), SERIES_KEYS).write.parquet(f"{run}/forecasts")
    forecasts = spark.read.parquet(f"{run}/forecasts")
    calibration.measured_coverage(forecasts).write.parquet(f"{run}/coverage")
    return forecasts
