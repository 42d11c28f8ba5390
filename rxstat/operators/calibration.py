"""Forecasts of many series whose bounds are as wide as past forecasts have been wrong.

A series is forecast by the mean of its last observed months.  The same forecast is made for every past
month as if it were the last one known, and its errors, relative to the level, are collected per measure
and months ahead.  The bounds of a new forecast hold the wanted share of these errors.  They assume no
distribution, and only months up to the cutoff take part: changing later ones changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTHS_AHEAD = 12
#: Observed months whose mean is the forecast.
LEVEL_MONTHS = 6
COVERAGE = 0.8


def _month(date: Column) -> Column:
    """Months since year 0, to count months ahead."""
    return F.year(date) * 12 + F.month(date) - 1


def calibrated_forecasts(series: DataFrame, cutoffs: DataFrame, keys: tuple[str, ...], coverage: float = COVERAGE) -> DataFrame:
    """Forecast every series for the 12 months after each cutoff.

    ``series`` holds the key columns, measure, ds (first day of the month) and y; months without y do not
    count.  Returns keys, measure, cutoff, year_month, actual (null where there is none), forecast, lower
    and upper, with 0 <= lower <= forecast <= upper.  Every series with a value up to the cutoff has
    rows.  Where no forecast so far ahead has been made before, the widest error of the measure holds,
    and without any past error the bounds are 0 and twice the forecast.
    """
    name = [*keys, "measure"]
    seen = series.where("y is not null").select(*name, _month(F.col("ds")).alias("month"), "y")
    recent = Window.partitionBy(*name).orderBy("month").rowsBetween(1 - LEVEL_MONTHS, 0)
    levels = seen.withColumn("level", F.avg("y").over(recent))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD)))
    known = seen.select(*name, F.col("month").alias("target"), F.col("y").alias("actual"))

    past = levels.select(*name, "level", "month", ahead.alias("ahead")).withColumn("target", F.col("month") + F.col("ahead"))
    errors = past.join(known, [*name, "target"]).where("level > 0").select(
        "measure", "ahead", "target", (F.abs(F.col("actual") - F.col("level")) / F.col("level")).alias("error"))
    ends = cutoffs.select("cutoff", _month(F.col("cutoff")).alias("last"))
    # The list of cutoffs is short; each sees the errors known by then.
    widths = (errors.join(F.broadcast(ends), F.col("target") <= F.col("last")).groupBy("cutoff", "measure", "ahead")
              .agg(F.percentile_approx("error", coverage, 10_000).alias("width")))
    widest = widths.groupBy("cutoff", "measure").agg(F.max("width").alias("widest"))

    now = (levels.join(F.broadcast(ends), F.col("month") <= F.col("last")).groupBy(*name, "cutoff", "last")
           .agg(F.max_by("level", "month").alias("forecast")).select("*", ahead.alias("ahead"))
           .withColumn("target", F.col("last") + F.col("ahead")))
    width = F.coalesce("width", "widest", F.lit(1.0)) * F.col("forecast")
    year_month = F.format_string("%04d-%02d", F.floor(F.col("target") / 12), F.col("target") % 12 + 1)
    return (now.join(widths, ["cutoff", "measure", "ahead"], "left").join(widest, ["cutoff", "measure"], "left")
            .join(known, [*name, "target"], "left")
            .select(*name, "cutoff", year_month.alias("year_month"), "actual", "forecast",
                    F.greatest(F.col("forecast") - width, F.lit(0.0)).alias("lower"), (F.col("forecast") + width).alias("upper")))


def measured_coverage(forecasts: DataFrame) -> DataFrame:
    """Per measure and months ahead, how many actual values there are and the share within the bounds."""
    months = _month(F.to_date("year_month", "yyyy-MM")) - _month(F.col("cutoff"))
    return (forecasts.where("actual is not null").groupBy("measure", months.alias("months_ahead"))
            .agg(F.count("*").alias("actuals"), F.avg(F.expr("cast(actual between lower and upper as double)")).alias("coverage")))
