"""Many-series forecasting: monthly series, rolling-origin folds, errors and the forecast table.

Series are long form ``(keys..., measure, ds, y)``; the national forecast
is the case with no keys.  Model fits run per series with
``groupBy(keys, measure).applyInPandas``: a series has one row per month,
so every group is bounded by the calendar, whatever the data volume.
Cross-validation adds the fold cutoff as a further group key.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, LongType, StringType, StructField, StructType

from rxstat.functions.numeric import ratio
from rxstat.operators import trend_model
from rxstat.session import checkpointed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEASURES = ["items", "nic", "cpi"]
# Prior scale of the slope change per measure: items change slowly, cost and unit cost more.
PRIOR_SCALES = {"items": 0.05, "nic": 0.30, "cpi": 0.30}


def monthly_series(staged: DataFrame, keys: tuple[str, ...] = (), cpi_places: int | None = 4) -> DataFrame:
    """Monthly items, NIC and cost per item (4 dp, ties to even) in long form; gaps stay gaps."""
    sums = staged.groupBy(*keys, "year_month").agg(F.sum("items").alias("items"), F.sum("nic").alias("nic"))
    cpi = ratio(F.col("nic"), F.col("items"))
    if cpi_places is not None:
        cpi = F.bround(cpi, cpi_places)
    wide = sums.select(*keys, F.to_date("year_month", "yyyy-MM").alias("ds"),
                       F.col("items").cast("double").alias("items"),
                       F.col("nic").cast("double").alias("nic"),
                       cpi.cast("double").alias("cpi"))
    return wide.select(*keys, F.expr("stack(3, 'items', items, 'nic', nic, 'cpi', cpi) AS (measure, y)"), "ds") \
        .select(*keys, "measure", "ds", "y")


def _cutoff_dates(dates: np.ndarray, initial: int, period: int, horizon: int) -> list:
    """Rolling-origin cutoffs (days), walking back from ``last - horizon``.

    A step that leaves no date in ``(c, c + horizon]`` jumps to the latest
    date at or before ``c``, minus the horizon.  Cutoffs earlier than
    ``first + initial`` end the walk.
    """
    day = np.timedelta64(1, "D")
    first, last = dates.min(), dates.max()
    c = last - horizon * day
    kept = []
    while c >= first + initial * day:
        kept.append(c)
        c = c - period * day
        if not ((dates > c) & (dates <= c + horizon * day)).any() and c > first:
            c = dates[dates <= c].max() - horizon * day
    return kept


def cv_folds(series: DataFrame, keys: tuple[str, ...] = (), initial: int = 730, period: int = 180,
             horizon: int = 180) -> DataFrame:
    """Cutoffs per series key with training and test month counts."""
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = StructType(key_fields + [StructField("cutoff", DateType()), StructField("train_months", LongType()),
                                      StructField("test_months", LongType())])
    key_list = list(keys)

    def folds(pdf: pd.DataFrame) -> pd.DataFrame:
        dates = np.sort(pd.to_datetime(pdf["ds"]).values.astype("datetime64[D]"))
        rows = []
        for c in _cutoff_dates(dates, initial, period, horizon):
            train = int((dates <= c).sum())
            test = int(((dates > c) & (dates <= c + np.timedelta64(horizon, "D"))).sum())
            rows.append([pdf[k].iloc[0] for k in key_list] + [pd.Timestamp(c).date(), train, test])
        return pd.DataFrame(rows, columns=key_list + ["cutoff", "train_months", "test_months"])

    dates = series.select(*keys, "ds").distinct()
    if keys:
        return dates.groupBy(*keys).applyInPandas(folds, schema)
    return dates.withColumn("_series", F.lit(0)).groupBy("_series").applyInPandas(folds, schema)


def fold_rows(series: DataFrame, folds: DataFrame, keys: tuple[str, ...] = (), horizon: int = 180) -> DataFrame:
    """Series rows tagged per fold as ``train`` (ds <= cutoff) or ``test`` (within the horizon)."""
    if keys:
        joined = series.join(folds.select(*keys, "cutoff"), list(keys), "inner")
    else:
        cutoffs = folds.select(F.collect_list("cutoff")).scalar()
        joined = series.withColumn("cutoff", F.explode(cutoffs))
    role = (F.when(F.col("ds") <= F.col("cutoff"), F.lit("train"))
             .when(F.col("ds") <= F.date_add(F.col("cutoff"), horizon), F.lit("test")))
    return joined.withColumn("role", role).where(F.col("role").isNotNull())


def seasonal_naive(series: DataFrame, keys: tuple[str, ...] = (), periods: int = 12) -> DataFrame:
    """Baseline model: the value 12 months earlier, else the month's own value; +/-10% band.

    Predicts every observed month and ``periods`` months after each series'
    last month.  Deterministic, so it also serves to check table assembly.
    Predictions are decimals: as doubles, a tenth more or less than an amount
    in pence could fall on the wrong side when rounded to pence.
    """
    group = [*keys, "measure"]
    last = series.groupBy(*group).agg(F.max("ds").alias("_last"))
    future = last.select(*group, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_i"), "_last") \
        .select(*group, F.add_months("_last", F.col("_i")).alias("ds"))
    calendar = series.select(*group, "ds").unionByName(future)
    lagged = series.select(*group, F.add_months("ds", 12).alias("ds"), F.col("y").alias("_lag"))
    own = series.select(*group, "ds", F.col("y").alias("_own"))
    pred = calendar.join(lagged, [*group, "ds"], "left").join(own, [*group, "ds"], "left") \
        .withColumn("yhat", F.coalesce("_lag", "_own").cast(DecimalType(30, 12)))
    return pred.select(*group, "ds", "yhat", (F.col("yhat") * F.lit(Decimal("0.9"))).alias("yhat_lower"),
                       (F.col("yhat") * F.lit(Decimal("1.1"))).alias("yhat_upper"))


def _clip(c: Column) -> Column:
    return F.when(c < 0, F.lit(0)).otherwise(c)


def _number(c: Column, precision: int, scale: int) -> Column:
    return F.bround(c, 2).cast(DecimalType(precision, scale))


def _table_columns() -> list[Column]:
    """Actuals, forecasts and bounds of a forecast table, rounded and clipped."""
    cols = [F.date_format("ds", "yyyy-MM").alias("year_month"),
            F.bround(F.col("a_items"), 2).cast("bigint").alias("actual_items"),
            _number(F.col("a_nic"), 15, 2).alias("actual_nic"),
            _number(F.col("a_cpi"), 10, 4).alias("actual_cpi")]
    for m, (p, s) in [("items", (15, 2)), ("nic", (15, 2)), ("cpi", (10, 4))]:
        cols += [_number(_clip(F.col(f"{m}_forecast")), p, s).alias(f"{m}_forecast"),
                 _number(_clip(F.col(f"{m}_lower")), p, s).alias(f"{m}_lower"),
                 _number(F.col(f"{m}_upper"), p, s).alias(f"{m}_upper")]
    return cols


def _by_measure(pairs: list[tuple[str, str]]) -> list[Column]:
    return [F.max(F.when(F.col("measure") == m, F.col(src))).alias(dst.format(m)) for m in MEASURES for src, dst in pairs]


PREDICTED = [("yhat", "{}_forecast"), ("yhat_lower", "{}_lower"), ("yhat_upper", "{}_upper")]


def series_forecast_table(predictions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The forecast table of every series, from unclipped :func:`fit_forecast` rows.

    These carry the actuals, so the series is not read again.  Every observed month has items; months
    without are those after the series' own last one.
    """
    wide = predictions.groupBy(*keys, "ds").agg(*_by_measure([("y", "a_{}"), *PREDICTED]))
    return wide.select(*keys, *_table_columns(), F.col("a_items").isNull().alias("is_forecast"))


def forecast_table(series: DataFrame, predictions: DataFrame) -> DataFrame:
    """The 14-column national forecast table from actuals and per-measure predictions.

    ``is_forecast`` marks months after the last actual month.  Forecasts and
    lower bounds are clipped at 0 (upper bounds are not); every number is
    rounded to 2 dp, ties to even.
    """
    actual = series.groupBy("ds").agg(*_by_measure([("y", "a_{}")]))
    last = series.select(F.max("ds")).scalar()
    table = predictions.groupBy("ds").agg(*_by_measure(PREDICTED)).join(actual, "ds", "left")
    return table.select(*_table_columns(), (F.col("ds") > last).alias("is_forecast"))


FORECAST_SCHEMA_TAIL = [StructField("measure", StringType()), StructField("ds", DateType()),
                        StructField("y", DoubleType()), StructField("yhat", DoubleType()),
                        StructField("yhat_lower", DoubleType()), StructField("yhat_upper", DoubleType()),
                        StructField("status", StringType())]


def fit_forecast(series: DataFrame, keys: tuple[str, ...] = (), periods: int = 12,
                 changepoint: str | None = "2022-01-01", prior_scales: dict[str, float] | None = None,
                 order: int = 10, clip: bool = True) -> DataFrame:
    """Fit every (keys, measure) series in parallel; history and ``periods`` future months.

    Items and costs cannot be negative, so forecasts and bounds are clipped at 0 unless ``clip`` is
    false, as for :func:`forecast_table`, which clips all but the upper bounds.
    """
    scales = dict(PRIOR_SCALES if prior_scales is None else prior_scales)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = StructType(key_fields + FORECAST_SCHEMA_TAIL)
    key_list = list(keys)

    def body(pdf: pd.DataFrame) -> pd.DataFrame:
        out = trend_model.forecast_group(pdf, key_list, periods, changepoint, scales, order)
        if clip:
            bounds = ["yhat", "yhat_lower", "yhat_upper"]
            out[bounds] = out[bounds].clip(lower=0)
        return out

    return series.groupBy(*keys, "measure").applyInPandas(body, schema)


def fit_backtest(series: DataFrame, folds: DataFrame, keys: tuple[str, ...] = (), horizon: int = 180,
                 changepoint: str | None = "2022-01-01", prior_scales: dict[str, float] | None = None,
                 order: int = 10) -> DataFrame:
    """Refit each series per fold on its training months and predict the test months."""
    scales = dict(PRIOR_SCALES if prior_scales is None else prior_scales)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = StructType(key_fields + [StructField("measure", StringType()), StructField("cutoff", DateType()),
                                      StructField("ds", DateType()), StructField("y", DoubleType()),
                                      StructField("yhat", DoubleType()), StructField("status", StringType())])
    key_list = list(keys)

    def body(pdf: pd.DataFrame) -> pd.DataFrame:
        return trend_model.backtest_group(pdf, key_list, changepoint, scales, order)

    rows = fold_rows(series, folds, keys, horizon)
    return rows.groupBy(*keys, "measure", "cutoff").applyInPandas(body, schema)


def naive_backtest(series: DataFrame, folds: DataFrame, keys: tuple[str, ...] = (),
                   horizon: int = 180) -> DataFrame:
    """Seasonal-naive fold predictions: each test month predicted by the value 12 months earlier."""
    tests = fold_rows(series, folds, keys, horizon).where(F.col("role") == "test")
    lagged = series.select(*keys, "measure", F.add_months("ds", 12).alias("ds"), F.col("y").alias("yhat"))
    return tests.join(lagged, [*keys, "measure", "ds"], "inner").where(F.col("yhat").isNotNull()) \
        .select(*keys, "measure", "cutoff", "ds", "y", "yhat")


def horizon_mape(predictions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """MAPE averaged over rolling horizon windows, plus the plain MAPE, per (keys, measure).

    Errors are reduced to per-horizon sums and counts in Spark; only those
    (at most one row per horizon day) reach the grouped Python step.  With
    ``w = max(1, floor(0.1 n))``, each horizon H averages the last ``w``
    errors up to H, taking the earliest horizon's mean for any shortfall.
    """
    errs = (predictions.where(F.col("y").isNotNull() & F.col("yhat").isNotNull() & (F.col("y") != 0))
            .select(*keys, "measure", F.datediff("ds", "cutoff").alias("h"),
                    (F.abs(F.col("y") - F.col("yhat")) / F.abs(F.col("y"))).alias("e")))
    per_h = errs.groupBy(*keys, "measure", "h").agg(F.count(F.lit(1)).alias("n"), F.sum("e").alias("s"))
    key_fields = [f for f in predictions.schema.fields if f.name in keys]
    schema = StructType(key_fields + [StructField("measure", StringType()), StructField("mape", DoubleType()),
                                      StructField("plain_mape", DoubleType())])
    key_list = list(keys)

    def body(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("h")
        n, s = pdf["n"].to_numpy(float), pdf["s"].to_numpy(float)
        total = n.sum()
        w = max(1, int(np.floor(0.1 * total)))
        cn, cs = np.cumsum(n), np.cumsum(s)
        before_n = np.concatenate([[0.0], cn[:-1]])
        values = []
        for i in range(len(n)):
            if cn[i] < w:
                continue
            j = int(np.searchsorted(before_n, cn[i] - w, side="right")) - 1
            inside_n, inside_s = cn[i] - cn[j], cs[i] - cs[j]
            values.append((inside_s + (w - inside_n) * s[j] / n[j]) / w)
        row = [pdf[k].iloc[0] for k in key_list + ["measure"]]
        mape = float(np.mean(values)) * 100 if values else np.nan
        return pd.DataFrame([row + [mape, float(s.sum() / total) * 100]], columns=key_list + ["measure", "mape",
                                                                                             "plain_mape"])

    out = per_h.groupBy(*keys, "measure").applyInPandas(body, schema)
    return out.select(*keys, "measure", F.round("mape", 2).alias("mape"), F.round("plain_mape", 2).alias("plain_mape"))


def insert_absent_months(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``incoming`` whose month is not stored yet, with forecast ids above the stored maximum.

    New months per run are bounded by the forecast horizon, so numbering
    them in month order is cheap.
    """
    from pyspark.sql import Window
    fresh = incoming.join(stored.select("year_month"), "year_month", "left_anti")
    top = stored.select(F.coalesce(F.max("forecast_id"), F.lit(0))).scalar()
    return fresh.select((top + F.row_number().over(Window.orderBy("year_month"))).cast("bigint")
                        .alias("forecast_id"), *incoming.columns)


def accuracy_by_horizon(predictions: dict[str, DataFrame], keys: tuple[str, ...] = ()) -> DataFrame:
    """MAPE per model, measure and horizon month (months after the cutoff's month).

    ``predictions`` maps a model name to fold predictions
    ``(keys..., measure, cutoff, ds, y, yhat)``.  Rows with a missing or zero
    actual are left out; ``n`` counts the rows behind each figure.
    """
    frames = []
    for model, preds in predictions.items():
        lead = F.months_between(F.trunc("ds", "month"), F.trunc("cutoff", "month")).cast("int")
        frames.append(preds.where(F.col("y").isNotNull() & F.col("yhat").isNotNull() & (F.col("y") != 0))
                      .select(F.lit(model).alias("model"), *keys, "measure", lead.alias("horizon_month"),
                              (F.abs(F.col("y") - F.col("yhat")) / F.abs(F.col("y"))).alias("_e")))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows.groupBy("model", *keys, "measure", "horizon_month").agg(
        F.round(F.avg("_e") * 100, 2).alias("mape"), F.count(F.lit(1)).alias("n"))


def score_forecast(stored: DataFrame, series: DataFrame) -> DataFrame:
    """Errors of stored forecasts against actuals that came in since, per measure and month.

    Of several forecasts for a month the one with the lowest id counts.  A row ``ALL`` per measure
    holds the means over its months; its ``within_pct`` is the share of actuals inside the bounds.
    """
    values = [F.struct(F.lit(m).alias("measure"), *(F.col(f"f.{m}_{c}").cast("double").alias(c)
                                                    for c in ("forecast", "lower", "upper"))) for m in MEASURES]
    first = stored.where("is_forecast").groupBy("year_month").agg(F.min_by(F.struct("*"), "forecast_id").alias("f"))
    forecasts = first.select("year_month", F.explode(F.array(*values)).alias("v")).select("year_month", "v.*")
    actuals = series.where("y IS NOT NULL").select("measure", F.date_format("ds", "yyyy-MM").alias("year_month"),
                                                   F.col("y").alias("actual"))
    error = F.try_divide(F.col("forecast") - F.col("actual"), F.col("actual")) * 100
    within = F.when(F.col("actual").between(F.col("lower"), F.col("upper")), 100.0).otherwise(0.0)
    months = checkpointed(forecasts.join(actuals, ["measure", "year_month"]).select(
        "measure", "year_month", "actual", "forecast", "lower", "upper", error.alias("pct_error"),
        F.abs(error).alias("abs_pct_error"), within.alias("within_pct")))
    means = months.groupBy("measure").agg(F.lit("ALL").alias("year_month"), *(
        F.avg(c).alias(c) for c in ("pct_error", "abs_pct_error", "within_pct")))
    return months.unionByName(means, allowMissingColumns=True)
