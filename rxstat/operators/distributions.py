"""How a value spreads within each group: exact quartiles, whiskers, outliers and a histogram.

Groups may be of any size, so none is gathered in one task.  Values are counted in fine cells first.
The few cells that hold a quartile are then counted value by value, which gives the exact ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxstat.functions.joins import broadcast_if_small
from rxstat.session import checkpointed

BINS = 20
#: Cells per doubling of a value; a cell then spans less than a thousandth of its values.
CELLS = 2048
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
#: Values this close to a fence are inside it.
CLOSE = 1e-9


def _cell(value: Column) -> Column:
    """A number that never falls as ``value`` rises."""
    return (F.signum(value) * F.floor(F.log2(1 + F.abs(value) * 1e6) * CELLS)).cast("long")


def _ranked(counts: DataFrame, group: list[str], by: str) -> DataFrame:
    """Add ``below``, the number of values of the group that come before this row's."""
    before = Window.partitionBy(*group).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("below", F.coalesce(F.sum("n").over(before), F.lit(0)))


def quartiles(values: DataFrame, group: str) -> DataFrame:
    """n, min, max and the exact quartiles of ``value`` per group, interpolated linearly."""
    cells = values.groupBy(group, _cell(F.col("value")).alias("cell")).agg(
        F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"))
    sizes = cells.groupBy(group).agg(F.sum("n").alias("size"), F.min("least").alias("min"), F.max("most").alias("max"))
    places = F.explode(F.array(*(F.struct(F.lit(q).alias("quartile"), (F.lit(p) * (F.col("size") - 1)).alias("place"))
                                 for q, p in QUARTILES.items())))
    wanted = sizes.select(group, places.alias("at")).select(group, "at.*")
    wanted = wanted.select("*", F.explode(F.array_distinct(F.array(F.floor("place"), F.ceil("place")))).alias("rank"))
    in_row = (F.col("rank") >= F.col("below")) & (F.col("rank") < F.col("below") + F.col("n"))
    held = _ranked(cells.select(group, "cell", "n"), [group], "cell").join(wanted, group).where(in_row)
    held = held.select(group, "cell", "quartile", "place", "rank", F.col("below").alias("before"))
    # A few cells per group: sent to the values, which then stay where they are.
    held = checkpointed(held)
    near = values.withColumn("cell", _cell(F.col("value"))).join(
        broadcast_if_small(held.select(group, "cell").distinct()), [group, "cell"])
    exact = _ranked(near.groupBy(group, "cell", "value").agg(F.count("*").alias("n")), [group, "cell"], "value")
    found = exact.join(held.withColumn("rank", F.col("rank") - F.col("before")), [group, "cell"]).where(in_row)
    # Each of the two neighbours of a place counts by how close it is.
    weight = 1 - F.abs(F.col("place") - F.col("rank") - F.col("before"))
    points = found.groupBy(group).pivot("quartile", list(QUARTILES)).agg(F.sum(weight * F.col("value")))
    return sizes.join(points, group).select(group, F.col("size").alias("n"), "min", "q1", "median", "q3", "max")


def box_figures(values: DataFrame, group: str, bins: int = BINS) -> tuple[DataFrame, DataFrame]:
    """Per group the figures of a box plot and a histogram, and the rows that lie beyond the whiskers.

    ``values`` holds the group column and ``value``, neither null; its other columns come back with the
    outlying rows.  Whiskers end at the last value within 1.5 times the box's length.  The histogram has
    ``bins`` equal bins from the least value to the greatest, or one unit around a single value.
    """
    points = broadcast_if_small(checkpointed(quartiles(values, group)))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("value") >= F.col("q1") - reach - CLOSE) & (F.col("value") <= F.col("q3") + reach + CLOSE)
    spread = F.col("max") - F.col("min")
    place = F.when(spread > 0, (F.col("value") - F.col("min")) / F.nullif(spread, F.lit(0.0))).otherwise(0.5)
    rows = values.join(points, group).withColumn("inside", inside).withColumn(
        "bin", F.least(F.floor(place * bins), F.lit(bins - 1)))
    figures = rows.groupBy(group).agg(
        F.min(F.when(F.col("inside"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("inside"), F.col("value"))).alias("whisker_high"), F.count_if(~F.col("inside")).alias("outliers"),
        F.array(*(F.count_if(F.col("bin") == i) for i in range(bins))).alias("bins"))
    return points.join(figures, group), rows.where(~F.col("inside")).select(*values.columns)
