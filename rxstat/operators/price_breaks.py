"""Lasting shifts of a price level: the month that best splits a series into two flat parts.

A series has one value per month, so each is held as one array that the calendar bounds.  Every possible
split is judged by the squared distances of the values from the mean of their own side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstat.functions.numeric import fdiv

# Values, or sums of squares, that differ by less than this share count as equal.
TOLERANCE = 1e-9


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _mean(values: Column) -> Column:
    return _sum(values) / F.size(values)


def _spread(values: Column) -> Column:
    return F.aggregate(
        values, F.struct(_mean(values).alias("mean"), F.lit(0.0).alias("squares")),
        lambda s, v: F.struct(s["mean"].alias("mean"), (s["squares"] + (v - s["mean"]) * (v - s["mean"])).alias("squares")),
        lambda s: s["squares"])


def price_breaks(staged: DataFrame, name: str = "bnf_chemical_substance", side: int = 6) -> DataFrame:
    """Per ``name``, and once for all together (null), the month from which the cost per item kept a new level.

    Months without items are left out.  At least ``side`` months must lie before the break and from it on;
    series without room for that, or with a constant price, give no row.  Of equally good months the earliest
    is taken.  ``saved`` is what the items from the break on would have cost at the old level, less their cost.
    """
    monthly = (staged.groupBy(name, "year_month").agg(F.sum("items").alias("items"), F.sum("nic").alias("nic"))
               .select(F.explode(F.array(F.col(name), F.lit(None).cast("string"))).alias(name), "year_month", "items", "nic")
               .groupBy(name, "year_month").agg(F.sum("items").alias("items"), F.sum("nic").alias("nic"))
               .where("items > 0")
               .select(name, F.struct("year_month", fdiv(F.col("nic"), F.col("items")).alias("cpi"),
                                      F.col("items").cast("double").alias("items"),
                                      F.col("nic").cast("double").alias("nic")).alias("month")))
    series = monthly.groupBy(name).agg(F.array_sort(F.collect_list("month")).alias("months")) \
        .withColumn("cpi", F.col("months.cpi")).withColumn("n", F.size("months"))
    varies = F.array_max("cpi") - F.array_min("cpi") > TOLERANCE * F.array_max(F.transform("cpi", F.abs))
    series = series.where((F.col("n") >= 2 * side) & varies)

    def before(at: Column) -> Column:
        return F.slice("cpi", 1, at)

    def after(at: Column, column: str = "cpi") -> Column:
        return F.slice(column, at + 1, F.col("n") - at)

    # A split after the first k months puts the break at month k + 1.
    splits = F.transform(F.sequence(F.lit(side), F.col("n") - side),
                         lambda k: F.struct(k.alias("k"), (_spread(before(k)) + _spread(after(k))).alias("squares")))
    scored = series.withColumn("splits", splits).withColumn("least", F.array_min("splits.squares"))
    best = F.filter("splits", lambda s: s["squares"] <= F.col("least") * (1 + TOLERANCE))
    found = scored.withColumn("k", F.get(best, F.lit(0))["k"]).withColumn("later", after(F.col("k"), "months")) \
        .withColumn("cpi_before", _mean(before(F.col("k")))).withColumn("cpi_after", _mean(F.col("later.cpi")))
    return found.select(
        name, F.get("later", F.lit(0))["year_month"].alias("break_month"), "cpi_before", "cpi_after",
        fdiv((F.col("cpi_after") - F.col("cpi_before")) * 100, F.col("cpi_before")).alias("pct_change"),
        (F.col("cpi_before") * _sum(F.col("later.items")) - _sum(F.col("later.nic"))).alias("saved"))
