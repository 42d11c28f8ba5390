"""Forecasting: fold cutoffs, rolling-horizon MAPE against a brute force, model recovery, table rules."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rxstat.session import new_run_dir
from rxstat.operators import forecasting as fc
from rxstat.operators import trend_model


def _months(start, n):
    return [d.date() for d in pd.date_range(start, periods=n, freq="MS")]


def test_cutoffs_for_five_years_of_months(spark):
    series = spark.createDataFrame([("items", d, 1.0) for d in _months("2021-01-01", 60)], "measure string, ds date, y double")
    got = [(r.cutoff, r.train_months, r.test_months) for r in fc.cv_folds(series).orderBy("cutoff").collect()]
    assert [c for c, _, _ in got] == [datetime.date(2023, 6, 15), datetime.date(2023, 12, 12),
                                      datetime.date(2024, 6, 9), datetime.date(2024, 12, 6), datetime.date(2025, 6, 4)]
    assert [t for _, t, _ in got] == [30, 36, 42, 48, 54] and all(t == 6 for *_, t in got)


def _brute_rolling_mape(h, e):
    n = len(e)
    w = max(1, math.floor(0.1 * n))
    order = np.argsort(h, kind="stable")
    h, e = np.asarray(h)[order], np.asarray(e)[order]
    out = []
    for H in sorted(set(h)):
        upto = [(hh, ee) for hh, ee in zip(h, e) if hh <= H]
        if len(upto) < w:
            continue
        lower = sorted({hh for hh, _ in upto}, reverse=True)
        for hs in lower:
            if sum(1 for hh, _ in upto if hs <= hh) >= w:
                break
        inside = [ee for hh, ee in upto if hh > hs]
        at = [ee for hh, ee in upto if hh == hs]
        out.append((sum(inside) + (w - len(inside)) * (sum(at) / len(at))) / w)
    return 100 * float(np.mean(out)), 100 * float(np.mean(e))


def test_horizon_mape_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(37):
        cutoff = datetime.date(2023, 1, 1)
        ds = cutoff + datetime.timedelta(days=int(rng.integers(1, 40)))
        y = float(rng.uniform(50, 150))
        rows.append(("items", cutoff, ds, y, y * float(rng.uniform(0.7, 1.3))))
    preds = spark.createDataFrame(rows, "measure string, cutoff date, ds date, y double, yhat double")
    got = preds.transform(fc.horizon_mape).first()
    h = [(r[2] - r[1]).days for r in rows]
    e = [abs(r[3] - r[4]) / abs(r[3]) for r in rows]
    mape, plain = _brute_rolling_mape(h, e)
    assert got.mape == round(mape, 2) and got.plain_mape == round(plain, 2)


def test_model_recovers_known_series():
    ds = pd.Series(pd.date_range("2021-01-01", periods=60, freq="MS"))
    t = np.arange(60)
    rng = np.random.default_rng(1)
    truth = 1000 + 5 * t + 8 * np.maximum(t - 12, 0) + 60 * np.sin(2 * np.pi * t / 12)
    y = pd.Series(truth + rng.normal(0, 5, 60))
    future = trend_model.month_starts_after(ds.max(), 12)
    out, status = trend_model.fit_predict(ds, y, future, "2022-01-01", 0.05)
    assert status == "ok" and len(out) == 72
    fitted = out["yhat"].to_numpy()[:60]
    assert np.mean(np.abs(fitted - truth) / truth) < 0.02
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()
    width = (out["yhat_upper"] - out["yhat_lower"]).to_numpy()
    assert width[-1] >= width[59]


@pytest.mark.parametrize("values", [[7.0], [10.0, 20.0, 30.0], [0.0, 0.0]])
def test_short_series_keep_their_level(values):
    ds = pd.Series(pd.date_range("2021-01-01", periods=len(values), freq="MS"))
    future = trend_model.month_starts_after(ds.max(), 12)
    out, status = trend_model.fit_predict(ds, pd.Series(values), future, "2022-01-01", 0.05)
    assert status == "short" and len(out) == len(values) + 12
    assert out["yhat"].to_numpy() == pytest.approx(sum(values) / len(values), rel=0.02)
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()


def test_series_without_points_has_no_forecast():
    ds = pd.Series(pd.date_range("2021-01-01", periods=2, freq="MS"))
    out, status = trend_model.fit_predict(ds, pd.Series([None, None]), ds, None, 0.05)
    assert status == "empty" and out["yhat"].isna().all()


def test_backtest_trains_only_before_cutoff(spark):
    series = spark.createDataFrame([("items", d, float(i)) for i, d in enumerate(_months("2021-01-01", 60))],
                                   "measure string, ds date, y double")
    folds = fc.cv_folds(series)
    rows = fc.fold_rows(series, folds)
    bad = rows.where((F.col("role") == "train") & (F.col("ds") > F.col("cutoff"))).count()
    assert bad == 0
    preds = fc.fit_backtest(series, folds)
    assert preds.where(F.col("ds") <= F.col("cutoff")).count() == 0
    assert preds.count() == 30


def test_forecast_table_clips_and_flags(spark):
    series = spark.createDataFrame(
        [(m, d, v) for d in _months("2021-01-01", 2) for m, v in [("items", 10.0), ("nic", 20.0), ("cpi", 2.0)]],
        "measure string, ds date, y double")
    preds = spark.createDataFrame(
        [(m, d, -5.0, -9.0, -1.0) for d in _months("2021-01-01", 3) for m in ["items", "nic", "cpi"]],
        "measure string, ds date, yhat double, yhat_lower double, yhat_upper double")
    rows = {r.year_month: r for r in fc.forecast_table(series, preds).collect()}
    assert rows["2021-03"].is_forecast and not rows["2021-02"].is_forecast
    r = rows["2021-03"]
    assert (float(r.items_forecast), float(r.items_lower), float(r.items_upper)) == (0.0, 0.0, -1.0)
    assert r.actual_items is None and rows["2021-01"].actual_items == 10


def test_seasonal_naive_uses_same_month_last_year(spark):
    series = spark.createDataFrame([("items", d, float(i)) for i, d in enumerate(_months("2021-01-01", 14))],
                                   "measure string, ds date, y double")
    pred = {r.ds: r.yhat for r in fc.seasonal_naive(series, (), 12).collect()}
    assert pred[datetime.date(2021, 5, 1)] == 4.0
    assert pred[datetime.date(2022, 2, 1)] == 1.0
    assert pred[datetime.date(2022, 4, 1)] == 3.0
    assert pred[datetime.date(2023, 2, 1)] == 13.0 and len(pred) == 26


def test_accuracy_by_horizon(spark):
    rows = [("items", datetime.date(2023, 6, 15), datetime.date(2023, 7, 1), 100.0, 90.0),
            ("items", datetime.date(2023, 6, 15), datetime.date(2023, 8, 1), 100.0, 120.0),
            ("items", datetime.date(2023, 12, 12), datetime.date(2024, 1, 1), 50.0, 55.0),
            ("items", datetime.date(2023, 12, 12), datetime.date(2024, 2, 1), 0.0, 5.0)]
    preds = spark.createDataFrame(rows, "measure string, cutoff date, ds date, y double, yhat double")
    got = {(r.model, r.horizon_month): (r.mape, r.n) for r in fc.accuracy_by_horizon({"m": preds}).collect()}
    assert got == {("m", 1): (10.0, 2), ("m", 2): (20.0, 1)}


def test_baseline_table_stages_the_raw_rows_once(spark):
    from rxstat.plans.forecasting import baseline_forecast_table
    path = new_run_dir(spark, "test-baseline") + "/staged"
    spark.createDataFrame([("2021-01", 2, 3.0)], "year_month string, items long, nic double").write.parquet(path)
    table = baseline_forecast_table(spark.read.parquet(path))
    assert table.count() == 13 and not table.inputFiles()
