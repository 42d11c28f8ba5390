"""Dashboard measures over staged rows: shares, growth, rolling means, leaders.

Growth compares with the previous calendar year or month through a join on
the shifted period, so a gap in the calendar yields NULL instead of a
neighbouring period.  Rolling windows fan each month out to the months it
contributes to, which keeps the work distributed without a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxstat.functions.numeric import fdiv, ratio
from rxstat.session import checkpointed

NAME = "bnf_chemical_substance"


def _growth(new: Column, old: Column) -> Column:
    return F.try_divide((new.cast("double") - old.cast("double")) * 100, old.cast("double"))


def efficiency_gap(staged: DataFrame, band: float = 1.0) -> DataFrame:
    """Cost share minus item share per substance, labelled against ``band`` points."""
    sums = staged.groupBy(NAME).agg(F.sum("items").alias("_i"), F.sum("nic").alias("_n"))
    all_i = sums.select(F.sum("_i")).scalar()
    all_n = sums.select(F.sum("_n")).scalar()
    shares = sums.select(NAME, (fdiv(F.col("_i"), all_i) * 100).alias("items_share"),
                         (fdiv(F.col("_n"), all_n) * 100).alias("cost_share"))
    gap = F.col("cost_share") - F.col("items_share")
    return shares.withColumn("gap", gap).withColumn(
        "label", F.when(F.col("gap") > band, "Cost Burden")
                  .when(F.col("gap") < -band, "Cost Efficient").otherwise("Neutral"))


def _with_previous(df: DataFrame, keys: list[str], period: str, values: list[str]) -> DataFrame:
    """Rows of ``df`` with each value of the previous period (``period`` - 1) as ``_p_<value>``.

    Every row contributes to its own period and to the next one; a single
    aggregation pairs them, so no self-join is needed and a missing period
    leaves NULL.
    """
    own = df.select(*keys, period, *values, F.lit(True).alias("_own"))
    nxt = df.select(*keys, (F.col(period) + 1).alias(period), *values, F.lit(False).alias("_own"))
    both = own.unionByName(nxt)
    paired = both.groupBy(*keys, period).agg(
        *[F.max(F.when(F.col("_own"), F.col(v))).alias(v) for v in values],
        *[F.max(F.when(~F.col("_own"), F.col(v))).alias(f"_p_{v}") for v in values],
        F.max(F.col("_own").cast("int")).alias("_observed"))
    return paired.where(F.col("_observed") == 1).drop("_observed")


def annual_yoy(staged: DataFrame) -> DataFrame:
    """Year-on-year change of items, cost and cost per item, national and per substance.

    National and per-substance sums come from one grouping-sets aggregation.
    """
    sets = staged.groupingSets([["year"], [NAME, "year"]], "year", NAME).agg(
        F.sum("items").alias("items"), F.sum("nic").alias("cost"), F.grouping_id().alias("_gid"))
    yearly = sets.select(F.when(F.col("_gid") > 0, "national").otherwise("drug").alias("level"),
                         NAME, "year", "items", "cost")
    yearly = yearly.withColumn("cpi", fdiv(F.col("cost"), F.col("items")))
    paired = _with_previous(yearly.withColumn("_k", F.coalesce(F.col(NAME), F.lit(""))),
                            ["level", "_k"], "year", ["items", "cost", "cpi", NAME])
    return paired.select(
        "level", NAME, "year", F.col("items").cast("bigint").alias("items"),
        F.col("cost").cast(DecimalType(28, 2)).alias("cost"), "cpi",
        _growth(F.col("items"), F.col("_p_items")).alias("items_pct"),
        _growth(F.col("cost"), F.col("_p_cost")).alias("cost_pct"),
        _growth(F.col("cpi"), F.col("_p_cpi")).alias("cpi_pct"))


def _month_index(ym: Column) -> Column:
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1


def national_monthly(staged: DataFrame) -> DataFrame:
    return staged.groupBy("year_month").agg(F.sum("items").alias("items"), F.sum("nic").alias("cost"))


def monthly_mom(staged: DataFrame) -> DataFrame:
    """Month-on-month change in national items and cost; flags the latest month."""
    monthly = national_monthly(staged).withColumn("_idx", _month_index(F.col("year_month")))
    paired = _with_previous(monthly, [], "_idx", ["year_month", "items", "cost"])
    latest = paired.select(F.max("_idx")).scalar()
    return paired.select(
        "year_month", "items", "cost",
        _growth(F.col("items"), F.col("_p_items")).alias("items_mom_pct"),
        _growth(F.col("cost"), F.col("_p_cost")).alias("cost_mom_pct"),
        (F.col("_idx") == latest).alias("is_latest"))


def rolling_mean_items(staged: DataFrame, months: int = 3) -> DataFrame:
    """Trailing mean of national items over the observed months among m-2..m.

    Each month contributes to itself and the next ``months - 1`` months; one
    aggregation averages the contributions, keeping only observed months.
    """
    monthly = national_monthly(staged).select("year_month", "items",
                                              _month_index(F.col("year_month")).alias("_idx"))
    fanned = (monthly.select("year_month", "_idx", "items",
                             F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_lag"))
              .select((F.col("_idx") + F.col("_lag")).alias("_idx"), "_lag", "year_month", "items"))
    grouped = fanned.groupBy("_idx").agg(
        F.max(F.when(F.col("_lag") == 0, F.col("year_month"))).alias("year_month"),
        F.max(F.when(F.col("_lag") == 0, F.col("items"))).alias("items"),
        F.avg("items").alias("rolling_3m_items"))
    return grouped.where(F.col("year_month").isNotNull()).select("year_month", "items", "rolling_3m_items")


def year_kpis(staged: DataFrame) -> DataFrame:
    """Items, cost and cost per item of the latest year and the year before."""
    current = staged.select(F.max("year")).scalar()
    sums = staged.agg(
        F.coalesce(F.sum(F.when(F.col("year") == current, F.col("items"))), F.lit(0)).alias("ci"),
        F.coalesce(F.sum(F.when(F.col("year") == current, F.col("nic"))), F.lit(0)).alias("cn"),
        F.coalesce(F.sum(F.when(F.col("year") == current - 1, F.col("items"))), F.lit(0)).alias("pi"),
        F.coalesce(F.sum(F.when(F.col("year") == current - 1, F.col("nic"))), F.lit(0)).alias("pn"),
        F.max("year").alias("current_year"))
    return sums.select(
        F.col("current_year").cast("int"),
        F.col("ci").cast("bigint").alias("current_items"),
        F.col("cn").cast(DecimalType(28, 2)).alias("current_cost"),
        fdiv(F.col("cn"), F.col("ci")).alias("current_cpi"),
        F.col("pi").cast("bigint").alias("previous_items"),
        F.col("pn").cast(DecimalType(28, 2)).alias("previous_cost"),
        fdiv(F.col("pn"), F.col("pi")).alias("previous_cpi"))


def _rank(df: DataFrame, metric: str, k: int) -> DataFrame:
    top = df.orderBy(F.col("value").desc(), F.col("name").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.partitionBy(F.lit(metric)).orderBy(F.col("value").desc(), F.col("name").asc())
    return top.select(F.lit(metric).alias("metric"), F.row_number().over(w).cast("int").alias("rank"),
                      "name", "value")


def leaders(staged: DataFrame, y0: int = 2021, y1: int = 2025) -> DataFrame:
    """Leading substances and regions shown on the dashboard headline cards.

    Substance and region sums come from one grouping-sets aggregation, which
    is checkpointed (it is bounded by the substance and region lists) and
    read by every ranking.
    """
    sums = checkpointed(staged.groupingSets([[NAME], ["region_name"]], NAME, "region_name").agg(
        F.sum("items").alias("_i"), F.sum("nic").alias("_n"),
        F.sum(F.when(F.col("year") == y0, F.col("items")).otherwise(0)).alias("_i0"),
        F.sum(F.when(F.col("year") == y1, F.col("items")).otherwise(0)).alias("_i1"),
        F.count_if(F.col("year").isin(y0, y1)).alias("_in"),
        F.grouping_id().alias("_gid")))
    drugs = sums.where(F.col("_gid") == 1).select(F.col(NAME).alias("name"), "_i", "_n")
    regions = sums.where(F.col("_gid") == 2).select(F.col("region_name").alias("name"), "_i", "_i0", "_i1", "_in")
    cpi = drugs.select("name", fdiv(F.col("_n"), F.col("_i")).alias("value")).where(F.col("value").isNotNull())
    growth = (regions.where(F.col("_in") > 0)
              .select("name", _growth(F.col("_i1"), F.col("_i0")).alias("value"))
              .where(F.col("value").isNotNull()))
    return (_rank(drugs.select("name", F.col("_i").cast("double").alias("value")), "most_items_drug", 1)
            .unionByName(_rank(drugs.select("name", F.col("_n").cast("double").alias("value")),
                               "highest_cost_drug", 1))
            .unionByName(_rank(cpi, "highest_cpi_drug", 1))
            .unionByName(_rank(cpi, "top_cpi_drugs", 10))
            .unionByName(_rank(regions.select("name", F.col("_i").cast("double").alias("value")),
                               "largest_region", 1))
            .unionByName(_rank(growth, "fastest_growing_region", 1)))


def seasonality(staged: DataFrame) -> DataFrame:
    """Peak and trough month of national items in each year (ties to the earlier month)."""
    monthly = (staged.groupBy("year", "year_month").agg(F.sum("items").alias("items"))
               .withColumn("month", F.substring("year_month", 6, 2).cast("int")))
    return monthly.groupBy("year").agg(
        F.min_by("month", F.struct(-F.col("items"), F.col("month"))).alias("peak_month"),
        F.max("items").alias("peak_items"),
        F.min_by("month", F.struct(F.col("items"), F.col("month"))).alias("trough_month"),
        F.min("items").alias("trough_items"),
        F.count(F.lit(1)).alias("months"))


def month_year_matrix(staged: DataFrame, years: range = range(2021, 2026)) -> DataFrame:
    """National items with the twelve calendar months as rows and ``years`` as columns."""
    sums = staged.groupBy(F.substring("year_month", 6, 2).cast("int").alias("month")).agg(
        *(F.sum(F.when(F.col("year") == y, F.col("items"))).alias(f"items_{y}") for y in years),
        F.sum("items").alias("items_all"))
    months = staged.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(sums, "month", "left").withColumn(
        "month_name", F.date_format(F.make_date(F.lit(2000), "month", F.lit(1)), "MMMM")).select(
        "month", "month_name", *(f"items_{y}" for y in years), "items_all")


def drill_down(staged: DataFrame) -> DataFrame:
    """Totals along substance > region > year > month, with every subtotal and a grand total."""
    path = [NAME, "region_name", "year", "year_month"]
    rolled = staged.rollup(*path).agg(F.sum("items").alias("items"), F.sum("nic").alias("cost"),
                                      F.grouping_id().alias("_gid"))
    return rolled.select((F.lit(len(path)) - F.bit_count("_gid")).cast("int").alias("level"), *path,
                         F.col("items").cast("bigint"), F.col("cost").cast(DecimalType(28, 2)))


def cost_influencers(staged: DataFrame) -> DataFrame:
    """Mean unit cost of a substance's rows minus that of all other substances' rows."""
    unit = staged.where(F.col("items") > 0).select(NAME, ratio(F.col("nic"), F.col("items")).alias("_u"))
    per = unit.groupBy(NAME).agg(F.count(F.lit(1)).alias("rows"), F.sum("_u").alias("_s"))
    tot_n = per.select(F.sum("rows")).scalar()
    tot_s = per.select(F.sum("_s")).scalar()
    own = F.try_divide(F.col("_s"), F.col("rows"))
    rest = F.try_divide(tot_s - F.col("_s"), tot_n - F.col("rows"))
    return per.select(NAME, F.col("rows").cast("bigint"), (own - rest).cast("double").alias("influence"))
