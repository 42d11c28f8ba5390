"""Volume and cost reports over staged rows.

Every report aggregates staged rows (month x region x substance).  The
standard measures are ``total_items`` (sum of items), ``total_cost_gbp``
(sum of NIC) and the cost per item, a ratio of the two sums computed
exactly and rounded once, half away from zero, to 2 dp.  National totals
used as denominators come from a scalar subquery over the already
aggregated rows, so they cost one small extra aggregate and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstat.functions.numeric import pct, pct_change, ratio, sql_round
from rxstat.session import checkpointed


def _sums(df: DataFrame, *by: str | Column) -> DataFrame:
    return df.groupBy(*by).agg(F.sum("items").alias("_items"), F.sum("nic").alias("_nic"))


def _measures(ratio_name: str = "mean_cost_per_item") -> list[Column]:
    return [F.col("_items").alias("total_items"),
            F.col("_nic").alias("total_cost_gbp"),
            sql_round(ratio(F.col("_nic"), F.col("_items")), 2).alias(ratio_name)]


def totals(staged: DataFrame, *by: str) -> DataFrame:
    """Sums of items and cost with cost per item, nationally or grouped by ``by``."""
    return _sums(staged, *by).select(*by, *_measures())


def overall_totals(staged: DataFrame) -> DataFrame:
    """One row of national totals; an empty input gives NULL sums."""
    return _sums(staged).select(*_measures("overall_mean_cost_per_item"))


def annual_totals(staged: DataFrame) -> DataFrame:
    return totals(staged, "year")


def annual_mean_monthly_cost(staged: DataFrame) -> DataFrame:
    """Yearly cost divided by the number of months observed in that year."""
    per_year = staged.groupBy("year").agg(F.sum("nic").alias("_nic"),
                                         F.count_distinct("year_month").alias("_months"))
    return per_year.select("year", sql_round(ratio(F.col("_nic"), F.col("_months")), 2)
                           .alias("mean_monthly_cost_gbp"))


def monthly_cost(staged: DataFrame) -> DataFrame:
    """National cost per month, with its year."""
    return staged.groupBy("year", "year_month").agg(F.sum("nic").alias("cost"))


def pounds(cost: Column) -> Column:
    """A cost in pounds and pence, in the type of all cost columns."""
    return F.round(cost, 2).cast("decimal(28,2)")


def annual_monthly_cost_range(staged: DataFrame) -> DataFrame:
    """Lowest, highest and mean monthly national cost within each year."""
    per_year = monthly_cost(staged).groupBy("year").agg(
        F.min("cost").alias("_min"), F.max("cost").alias("_max"),
        F.sum("cost").alias("_sum"), F.count("cost").alias("_n"))
    return per_year.select(
        "year",
        pounds(F.col("_min")).alias("min_monthly_cost"),
        pounds(F.col("_max")).alias("max_monthly_cost"),
        sql_round(ratio(F.col("_sum"), F.col("_n")), 2).alias("mean_monthly_cost"))


def monthly_totals(staged: DataFrame) -> DataFrame:
    """National measures per month with year and full month name."""
    month = F.to_date(F.col("year_month"), "yyyy-MM")
    return (_sums(staged, "year_month", "year")
            .select("year_month", "year", F.date_format(month, "MMMM").alias("month_name"),
                    *_measures()))


def monthly_cost_yoy(staged: DataFrame) -> DataFrame:
    """Each month's cost against the same calendar month one year earlier.

    Each month contributes its cost to itself and, shifted by 12 months, to
    the month a year later; one aggregation then pairs them.  A gap in the
    calendar gives NULL rather than a neighbouring month, and the staged
    rows are aggregated once (no self-join).
    """
    joined = shifted_pairs(monthly_cost(staged).select("year_month", "cost"), "cost", 12)
    return joined.select(
        "year_month",
        pounds(F.col("cost")).alias("current_cost"),
        pounds(F.col("prior")).alias("prior_year_cost"),
        pounds(F.col("cost") - F.col("prior")).alias("cost_change"),
        sql_round(pct_change(F.col("cost"), F.col("prior")), 1).alias("pct_change"))


def shifted_pairs(monthly: DataFrame, value: str, months: int) -> DataFrame:
    """Observed months with their ``value`` and the value ``months`` earlier (``prior``)."""
    start = F.to_date("year_month", "yyyy-MM")
    fanned = monthly.select(F.explode(F.array(
        F.struct(F.col("year_month").alias("year_month"), F.col(value).alias("v"), F.lit(True).alias("own")),
        F.struct(F.date_format(F.add_months(start, months), "yyyy-MM").alias("year_month"),
                 F.col(value).alias("v"), F.lit(False).alias("own")))).alias("p")).select("p.*")
    paired = fanned.groupBy("year_month").agg(
        F.max(F.when(F.col("own"), F.col("v"))).alias(value),
        F.max(F.when(~F.col("own"), F.col("v"))).alias("prior"),
        F.max(F.col("own").cast("int")).alias("_observed"))
    return paired.where(F.col("_observed") == 1).drop("_observed")


def by_drug(staged: DataFrame) -> DataFrame:
    return totals(staged, "bnf_chemical_substance")


def top_k(df: DataFrame, measure: str, k: int, name: str = "bnf_chemical_substance") -> DataFrame:
    """The ``k`` largest rows by ``measure``; ties go to the smaller name."""
    return df.orderBy(F.col(measure).desc(), F.col(name).asc()).limit(k)


def top_drugs_by_items(staged: DataFrame, n: int = 10) -> DataFrame:
    return top_k(by_drug(staged), "total_items", n)


def top_drugs_by_cost(staged: DataFrame, n: int = 10) -> DataFrame:
    return top_k(by_drug(staged), "total_cost_gbp", n)


def drug_shares(staged: DataFrame) -> DataFrame:
    """Every substance's measures and its share of national items and cost."""
    sums = _sums(staged, "bnf_chemical_substance")
    all_items = sums.select(F.sum("_items")).scalar()
    all_nic = sums.select(F.sum("_nic")).scalar()
    return sums.select(
        "bnf_chemical_substance", *_measures(),
        sql_round(pct(F.col("_items"), all_items), 2).alias("pct_of_total_items"),
        sql_round(pct(F.col("_nic"), all_nic), 2).alias("pct_of_total_cost"))


def top_drug_annual_trend(staged: DataFrame, n: int = 5) -> DataFrame:
    """Yearly items and cost of the ``n`` substances with most items overall.

    The per-year, per-substance sums (bounded by years x substances) are
    checkpointed once; the ranking and the pick both read them.
    """
    yearly = checkpointed(_sums(staged, "year", "bnf_chemical_substance"))
    overall = yearly.groupBy("bnf_chemical_substance").agg(F.sum("_items").alias("_items"))
    leaders = top_k(overall, "_items", n).select("bnf_chemical_substance")
    picked = yearly.join(F.broadcast(leaders), "bnf_chemical_substance", "left_semi")
    return picked.select("year", "bnf_chemical_substance", F.col("_items").alias("total_items"),
                         pounds(F.col("_nic")).alias("total_cost_gbp"))


def region_annual(staged: DataFrame) -> DataFrame:
    return totals(staged, "region_name", "year")


def region_change(staged: DataFrame, y0: int = 2021, y1: int = 2025) -> DataFrame:
    """Change in each region's items and cost between years ``y0`` and ``y1``.

    A year without rows counts as 0; the percent change is NULL when the
    base-year sum is 0.
    """
    scoped = staged.where(F.col("year").isin(y0, y1))

    def in_year(c: str, y: int) -> Column:
        return F.sum(F.when(F.col("year") == y, F.col(c)).otherwise(F.lit(0)))

    sums = scoped.groupBy("region_name").agg(
        in_year("items", y0).alias("_i0"), in_year("items", y1).alias("_i1"),
        in_year("nic", y0).alias("_c0"), in_year("nic", y1).alias("_c1"))
    return sums.select(
        "region_name",
        F.col("_i0").cast("bigint").alias(f"items_{y0}"),
        F.col("_i1").cast("bigint").alias(f"items_{y1}"),
        sql_round(pct_change(F.col("_i1"), F.col("_i0")), 1).alias("items_pct_change"),
        F.round("_c0", 2).cast("decimal(28,2)").alias(f"cost_{y0}"),
        F.round("_c1", 2).cast("decimal(28,2)").alias(f"cost_{y1}"),
        sql_round(pct_change(F.col("_c1"), F.col("_c0")), 1).alias("cost_pct_change"))


def region_monthly(staged: DataFrame) -> DataFrame:
    return totals(staged, "year_month", "year", "region_name") \
        .select("year_month", "year", "region_name", "total_items", "total_cost_gbp",
                "mean_cost_per_item")


def only_drug(staged: DataFrame, drug: str) -> DataFrame:
    return staged.where(F.col("bnf_chemical_substance") == F.lit(drug))


def drug_summary(staged: DataFrame, drug: str) -> DataFrame:
    """Always one row: the drug's measures and shares of all staged rows."""
    mine = F.col("bnf_chemical_substance") == F.lit(drug)
    sums = staged.agg(
        F.max(F.when(mine, F.col("bnf_chemical_substance"))).alias("bnf_chemical_substance"),
        F.sum(F.when(mine, F.col("items"))).alias("_items"),
        F.sum(F.when(mine, F.col("nic"))).alias("_nic"),
        F.sum("items").alias("_all_items"), F.sum("nic").alias("_all_nic"))
    return sums.select(
        "bnf_chemical_substance", *_measures(),
        sql_round(pct(F.col("_items"), F.col("_all_items")), 2).alias("pct_of_total_items"),
        sql_round(pct(F.col("_nic"), F.col("_all_nic")), 2).alias("pct_of_total_cost"))


def drug_annual(staged: DataFrame, drug: str) -> DataFrame:
    return totals(only_drug(staged, drug), "year")


def drug_monthly(staged: DataFrame, drug: str) -> DataFrame:
    return totals(only_drug(staged, drug), "year_month")


def drug_by_region(staged: DataFrame, drug: str) -> DataFrame:
    return totals(only_drug(staged, drug), "region_name")


def drug_cost_vs_average(staged: DataFrame, n: int = 10) -> DataFrame:
    """Cost per item of the ``n`` most prescribed substances against the national one."""
    sums = _sums(staged, "bnf_chemical_substance")
    national = sums.select(ratio(F.sum("_nic"), F.sum("_items"))).scalar()
    top = top_k(sums, "_items", n)
    own = ratio(F.col("_nic"), F.col("_items"))
    return top.select(
        "bnf_chemical_substance", *_measures(),
        sql_round(F.try_divide(own * F.lit(100), national).cast("decimal(38,12)") - F.lit(100), 1)
         .alias("pct_above_below_national_avg"))


def slice_by(df: DataFrame, **conditions) -> DataFrame:
    """Keep rows matching every condition: a value means equality, a list or tuple ``IN``,
    and ``...`` (Ellipsis) means the column is not NULL."""
    for column, wanted in conditions.items():
        c = F.col(column)
        if wanted is Ellipsis:
            df = df.where(c.isNotNull())
        elif isinstance(wanted, (list, tuple, set)):
            df = df.where(c.isin(list(wanted)))
        else:
            df = df.where(c == F.lit(wanted))
    return df
