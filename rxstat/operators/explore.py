"""Exploratory summaries over explore rows (text kept exactly as written).

Explore rows carry ``year, year_month, region_name, bnf_chemical_substance,
items`` (bigint) and ``cost`` (double, unrounded).  These operators return
the tables behind exploratory charts: rankings, trends, distributions,
cross-tabs and one-substance drill-downs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxstat.functions.numeric import fdiv
from rxstat.functions.text import strip_ws, title_case

NAME = "bnf_chemical_substance"
# Explore costs are doubles converted from exact decimal sums; casting back to
# this width recovers the exact value, so re-summed totals round deterministically.
EXACT = DecimalType(38, 8)


def exact_cost() -> Column:
    return F.col("cost").cast(EXACT)


def _by_drug(df: DataFrame) -> DataFrame:
    return df.groupBy(NAME).agg(F.sum("items").alias("items"), F.sum("cost").alias("cost"))


def _ranked(df: DataFrame, measure: str, k: int, label: str) -> DataFrame:
    w = Window.partitionBy(F.lit(label)).orderBy(F.col(measure).desc(), F.col(NAME).asc())
    return (df.orderBy(F.col(measure).desc(), F.col(NAME).asc()).limit(k)
            .select(F.lit(label).alias("ranking"), F.row_number().over(w).cast("int").alias("rank"),
                    NAME, "items", "cost"))


def top_drugs_explore(explore: DataFrame, n: int = 10, n_year: int = 5, year: int = 2024) -> DataFrame:
    """Top substances by items, by cost, and by items within one year."""
    overall = _by_drug(explore)
    in_year = _by_drug(explore.where(F.col("year") == year))
    return (_ranked(overall, "items", n, "items")
            .unionByName(_ranked(overall, "cost", n, "cost"))
            .unionByName(_ranked(in_year, "items", n_year, f"items_{year}")))


def drug_region_annual_cost(explore: DataFrame, drug: str, region: str) -> DataFrame:
    return (explore.where((F.col(NAME) == drug) & (F.col("region_name") == region))
            .groupBy("year").agg(F.sum("cost").alias("cost")))


def drug_monthly_cost(explore: DataFrame, drug: str) -> DataFrame:
    """Monthly national cost of one substance in whole pounds, ties to even."""
    return (explore.where(F.col(NAME) == drug).groupBy("year_month")
            .agg(F.bround(F.sum(exact_cost()), 0).cast("bigint").alias("cost")))


def national_trend(explore: DataFrame) -> DataFrame:
    """Unrounded national items and cost per month and per year."""
    monthly = explore.groupBy("year", "year_month").agg(
        F.sum("items").alias("items"), F.sum("cost").alias("cost"))
    yearly = monthly.groupBy("year").agg(F.sum("items").alias("items"), F.sum("cost").alias("cost"))
    return (monthly.select(F.lit("month").alias("grain"), F.col("year_month").alias("period"),
                           "items", "cost")
            .unionByName(yearly.select(F.lit("year").alias("grain"),
                                       F.col("year").cast("string").alias("period"),
                                       "items", "cost")))


def monthly_national_cost(explore: DataFrame) -> DataFrame:
    return (explore.groupBy("year_month").agg(F.sum("cost").alias("cost"))
            .withColumn("year", F.substring("year_month", 1, 4).cast("int")))


def annual_cost_distribution(explore: DataFrame) -> DataFrame:
    """Per year: five-number summary of monthly cost, box whiskers and outliers.

    Quartiles are exact (linear interpolation); a year has at most twelve
    monthly values, so the exact percentile holds little per group.
    """
    monthly = monthly_national_cost(explore)
    quart = monthly.groupBy("year").agg(
        F.min("cost").alias("min_cost"),
        F.percentile("cost", 0.25).alias("q1_cost"),
        F.percentile("cost", 0.5).alias("median_cost"),
        F.percentile("cost", 0.75).alias("q3_cost"),
        F.max("cost").alias("max_cost"))
    fences = quart.select(
        "*",
        (F.col("q1_cost") - 1.5 * (F.col("q3_cost") - F.col("q1_cost"))).alias("_lo"),
        (F.col("q3_cost") + 1.5 * (F.col("q3_cost") - F.col("q1_cost"))).alias("_hi"))
    whiskers = (monthly.join(fences.select("year", "_lo", "_hi"), "year")
                .groupBy("year").agg(
                    F.min(F.when(F.col("cost") >= F.col("_lo"), F.col("cost"))).alias("whisker_low"),
                    F.max(F.when(F.col("cost") <= F.col("_hi"), F.col("cost"))).alias("whisker_high")))
    counted = (monthly.join(whiskers, "year")
               .groupBy("year").agg(F.count_if((F.col("cost") < F.col("whisker_low"))
                                               | (F.col("cost") > F.col("whisker_high"))).alias("outliers")))
    return (quart.join(whiskers, "year").join(counted, "year")
            .select("year", "min_cost", "q1_cost", "median_cost", "q3_cost", "max_cost",
                    "whisker_low", "whisker_high", F.col("outliers").cast("bigint")))


def annual_mean_cost(explore: DataFrame) -> DataFrame:
    return monthly_national_cost(explore).groupBy("year").agg(F.avg("cost").alias("mean_cost"))


def year_by_region(explore: DataFrame) -> DataFrame:
    """Years as rows and regions as columns, for cost and for items.

    Spellings of a region that differ in case or padding share a column, and rows
    with a blank region have the column ``Unnamed``.  One
    pivot over the long form; Spark gathers the distinct region labels first,
    which is the only data that reaches the driver.
    """
    region = title_case(strip_ws("region_name"))
    cleaned = explore.withColumn("region_name", F.when(region == "", "Unnamed").otherwise(region))
    long = cleaned.select("year", "region_name", F.expr(
        "stack(2, 'cost', cost, 'items', CAST(items AS DOUBLE)) AS (measure, value)"))
    return long.groupBy("measure", "year").pivot("region_name").agg(F.sum("value"))


def region_by_year(explore: DataFrame, years=(2021, 2022, 2023, 2024, 2025),
                   base: int = 2021, later: int = 2024) -> DataFrame:
    """Per measure and region: yearly sums, and percent change between two years."""
    long = explore.select("year", "region_name", F.expr(
        "stack(2, 'items', CAST(items AS DECIMAL(38,8)), 'cost', CAST(cost AS DECIMAL(38,8))) "
        "AS (measure, value)"))
    cells = long.groupBy("measure", "region_name").agg(
        *[F.sum(F.when(F.col("year") == y, F.col("value"))).alias(f"y{y}") for y in years])

    def rounded(c: Column) -> Column:
        return F.when(F.col("measure") == "items", F.bround(c, 0)).otherwise(F.bround(c, 2))

    rounded_cells = cells.select("measure", "region_name",
                                 *[rounded(F.col(f"y{y}")).alias(f"y{y}") for y in years])
    b, later_cell = F.col(f"y{base}"), F.col(f"y{later}")
    change = F.bround(F.try_divide((later_cell - b) * 100, b), 1)
    return rounded_cells.select("measure", "region_name",
                                *[F.col(f"y{y}").cast("double") for y in years],
                                change.cast("double").alias(f"change_{base}_{later}"))


def _leaders(explore: DataFrame, n: int) -> DataFrame:
    sums = _by_drug(explore)
    by_items = sums.orderBy(F.col("items").desc(), F.col(NAME)).limit(n).select(NAME)
    by_cost = sums.orderBy(F.col("cost").desc(), F.col(NAME)).limit(n).select(NAME)
    return by_items.union(by_cost).distinct()


def driver_trends(explore: DataFrame, n: int = 5) -> DataFrame:
    """Monthly items and cost of the leaders by items or by cost."""
    picked = explore.join(F.broadcast(_leaders(explore, n)), NAME, "left_semi")
    return picked.groupBy("year_month", NAME).agg(F.sum("items").alias("items"),
                                                  F.sum("cost").alias("cost"))


def contribution(explore: DataFrame, n: int = 10) -> DataFrame:
    """Shares of national items and cost of the ``n`` most prescribed substances."""
    sums = _by_drug(explore)
    all_items = sums.select(F.sum("items")).scalar()
    all_cost = sums.select(F.sum("cost")).scalar()
    top = sums.orderBy(F.col("items").desc(), F.col(NAME)).limit(n)
    return top.select(NAME, (fdiv(F.col("items"), all_items) * 100).alias("items_percent"),
                      (fdiv(F.col("cost"), all_cost) * 100).alias("cost_percent"))


def drug_profile(explore: DataFrame, drug: str) -> DataFrame:
    mine = F.col(NAME) == drug
    sums = explore.agg(
        F.coalesce(F.sum(F.when(mine, F.col("items"))), F.lit(0)).alias("_i"),
        F.coalesce(F.sum(F.when(mine, F.col("cost"))), F.lit(0.0)).alias("_c"),
        F.sum("items").alias("_ai"), F.sum("cost").alias("_ac"))
    return sums.select(
        F.coalesce(fdiv(F.col("_i"), F.col("_ai")) * 100, F.lit(0.0)).alias("pct_of_items"),
        F.coalesce(fdiv(F.col("_c"), F.col("_ac")) * 100, F.lit(0.0)).alias("pct_of_cost"),
        fdiv(F.col("_c"), F.col("_i")).alias("mean_cost_per_item"))


def unit_costs(explore: DataFrame, drug: str) -> DataFrame:
    return (explore.where((F.col(NAME) == drug) & (F.col("items") > 0))
            .select("year_month", "region_name", (F.col("cost") / F.col("items")).alias("value")))


def histogram(values: DataFrame, col: str = "value", bins: int = 20) -> DataFrame:
    """Equal-width histogram with every bin present; the last bin includes the maximum.

    A constant input is widened to ``[v - 0.5, v + 0.5]``.  Bin edges are
    ``lo + b * w``; a value is placed by comparing it with those edges.  The
    range comes from scalar subqueries, so values are never joined to it.
    """
    stats = values.agg(F.min(col).alias("_min"), F.max(col).alias("_max"))
    rng = stats.where(F.col("_min").isNotNull()).select(
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))
    lo = rng.select("lo").scalar()
    w = rng.select((F.col("hi") - F.col("lo")) / bins).scalar()
    v = F.col(col)
    guess = F.least(F.greatest(F.floor((v - lo) / w), F.lit(0)), F.lit(bins - 1))
    idx = (F.when((v < lo + guess * w) & (guess > 0), guess - 1)
            .when((v >= lo + (guess + 1) * w) & (guess < bins - 1), guess + 1)
            .otherwise(guess))
    counts = (values.groupBy((idx + 1).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    frame = rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return (frame.join(counts, "bin", "left")
            .select("bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    F.when(F.col("bin") == bins, F.col("hi"))
                     .otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def drug_unit_cost_histogram(explore: DataFrame, drug: str, bins: int = 20) -> DataFrame:
    return histogram(unit_costs(explore, drug), "value", bins)


def drug_mean_unit_cost(explore: DataFrame, drug: str) -> DataFrame:
    """Plain monthly mean of regional cost per item (not volume-weighted)."""
    rows = explore.where(F.col(NAME) == drug)
    return rows.groupBy("year_month").agg(
        F.avg(F.when(F.col("items") > 0, F.col("cost") / F.col("items"))).alias("mean_cost_item"))


def drug_volume_vs_price(explore: DataFrame, drug: str) -> DataFrame:
    """Monthly items against the volume-weighted cost per item."""
    sums = (explore.where(F.col(NAME) == drug).groupBy("year_month")
            .agg(F.sum("items").alias("items"), F.sum("cost").alias("cost")))
    return sums.withColumn("mean_cost_item", fdiv(F.col("cost"), F.col("items")))


def drug_region_extremes(explore: DataFrame, drug: str) -> DataFrame:
    """Regions with highest and lowest cost per item and total spending for one drug."""
    regions = (explore.where(F.col(NAME) == drug).groupBy("region_name")
               .agg(F.sum("cost").alias("cost"), F.sum("items").alias("items"))
               .withColumn("cpi", fdiv(F.col("cost"), F.col("items"))))
    name = F.col("region_name")
    has_cpi = F.col("cpi").isNotNull()
    return (regions.agg(
        F.min_by(name, F.when(has_cpi, F.struct(-F.col("cpi"), name))).alias("highest_cpi_region"),
        F.max("cpi").alias("highest_cpi"),
        F.min_by(name, F.when(has_cpi, F.struct(F.col("cpi"), name))).alias("lowest_cpi_region"),
        F.min("cpi").alias("lowest_cpi"),
        F.min_by(name, F.struct(-F.col("cost"), name)).alias("highest_spending_region"),
        F.min_by(name, F.struct(F.col("cost"), name)).alias("lowest_spending_region"),
        F.count(F.lit(1)).alias("_regions"))
        .where(F.col("_regions") > 0).drop("_regions"))
