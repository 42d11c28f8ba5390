"""Spread of values, factor effects and calibrated bounds against NumPy, on small made-up rows."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxstat.operators.calibration import calibrated_forecasts, measured_coverage
from rxstat.operators.distributions import box_figures
from rxstat.operators.effects import factor_effects


def test_box_figures(spark):
    draw = np.random.default_rng(4)
    groups = {"one": [2.5], "same": [3.0] * 7, "zero": [-1.0, 0.0, 0.0, 4.0], "two": [1.0, 2.0],
              "many": [*draw.lognormal(1, 1, 400), 500.0, 501.0], "ties": list(draw.integers(1, 5, 101).astype(float))}
    rows = [(g, float(v), i) for g, values in groups.items() for i, v in enumerate(values)]
    figures, outlying = box_figures(spark.createDataFrame(rows, "name string, value double, line int").repartition(3), "name")
    found = {r[0]: r for r in figures.collect()}
    beyond = {(r[0], r.line) for r in outlying.collect()}
    for name, values in groups.items():
        row, values = found[name], np.array(values)
        points = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        assert [row["min"], row.q1, row["median"], row.q3, row["max"]] == pytest.approx(points)
        reach = 1.5 * (points[3] - points[1])
        inside = (values >= points[1] - reach - 1e-9) & (values <= points[3] + reach + 1e-9)
        assert (row.whisker_low, row.whisker_high, row.outliers) == (values[inside].min(), values[inside].max(), (~inside).sum())
        assert row.bins == np.histogram(values, 20)[0].tolist() and row.n == len(values)
        assert {i for n, i in beyond if n == name} == set(np.flatnonzero(~inside))


def test_effects_match_least_squares(spark):
    draw = np.random.default_rng(1)
    rows = [(f"s{draw.integers(4)}", f"r{draw.integers(3)}", int(2020 + draw.integers(2)), float(draw.normal())) for _ in range(60)]
    rows += [("alone", "far", 2020, 5.0)]  # Nothing tells this substance from its region.
    found = {(r.factor, r.value): r for r in factor_effects(
        spark.createDataFrame(rows, "s string, r string, y int, cost double"), {"s": "s", "r": "r", "y": "y"}, "cost").collect()}
    names = sorted(found)
    design = np.array([[float(str(row["sry".index(f)]) == v) for f, v in names] for row in rows])
    cost = np.array([r[3] for r in rows])
    beta = np.linalg.lstsq(design, cost, rcond=None)[0]
    for i, name in enumerate(names):
        own = design[:, i] == 1
        effect = design[:, [j for j, n in enumerate(names) if n[0] == name[0]]] @ beta[[j for j, n in enumerate(names) if n[0] == name[0]]]
        assert found[name].rows == own.sum()
        assert found[name].plain_difference == pytest.approx(cost[own].mean() - cost[~own].mean())
        if name[1] in ("alone", "far"):
            assert found[name].adjusted_difference is None
        elif name[0] == "y":
            assert found[name].adjusted_difference == pytest.approx(effect[own].mean() - effect[~own].mean())
    one = factor_effects(spark.createDataFrame([("a", 1.0)], "s string, cost double"), {"s": "s"}, "cost").first()
    assert tuple(one) == ("s", "a", 1, None, None)


def test_bounds_use_the_past_only(spark):
    draw = np.random.default_rng(9)
    months = [datetime.date(2020 + m // 12, m % 12 + 1, 1) for m in range(48)]
    rows = [(f"k{k}", "items", d, float(draw.gamma(20, 5))) for k in range(40) for d in months if draw.random() > 0.1]
    rows += [("new", "items", datetime.date(2022, 12, 1), 3.0), ("later", "items", datetime.date(2023, 5, 1), 3.0), ("none", "items", months[0], None)]
    series = spark.createDataFrame(rows, "k string, measure string, ds date, y double")
    cutoffs = spark.createDataFrame([(datetime.date(2022, 12, 15),)], "cutoff date")
    found = calibrated_forecasts(series, cutoffs, ("k",))
    bounds = ["k", "year_month", "forecast", "lower", "upper"]
    seen = {tuple(r) for r in found.select(bounds).collect()}
    assert len(seen) == 41 * 12 and all(0 <= lower <= middle <= upper for *_, middle, lower, upper in seen)
    changed = series.withColumn("y", F.when(F.col("ds") > "2022-12-15", F.col("y") * 9).otherwise(F.col("y")))
    assert {tuple(r) for r in calibrated_forecasts(changed, cutoffs, ("k",)).select(bounds).collect()} == seen
    share = measured_coverage(found).agg(F.sum(F.col("coverage") * F.col("actuals")) / F.sum("actuals")).first()[0]
    assert 0.7 < share < 0.9
