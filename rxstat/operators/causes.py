"""Why costs change or differ, which values stand out, and what later deliveries corrected.

All operators start from staged rows (month x region x substance) or from raw
rows summed per file, so the frames they join or rank are bounded by the
calendar, the regions and the substance list, not by the raw row volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxstat.functions.numeric import fdiv, parse_number
from rxstat.operators.staging import clean_rows, derive_period, keep_listed
from rxstat.session import checkpointed
from rxstat.sources.landing import dedupe_lines

NAME = "bnf_chemical_substance"
GRAIN = ["year_month", "region_name", NAME]
MONEY = DecimalType(28, 2)


def cost_change_drivers(staged: DataFrame) -> DataFrame:
    """Each year's change in cost per substance, split into volume, mix and price effects.

    Volume is the growth of all prescribing, mix the shift towards or away from
    the substance, price the change of its cost per item.  The three add up to
    the change.  Each year's sums are fanned out to the next year, so a year and
    the one before meet in one aggregation.
    """
    sums = staged.groupBy("year", NAME).agg(F.sum("nic").alias("c"), F.sum("items").alias("q"))
    fanned = sums.withColumn("lag", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("year", F.col("year") + F.col("lag"))

    def side(lag: int, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("lag") == lag, F.col(value))), F.lit(0))

    year = Window.partitionBy("year")
    pairs = fanned.groupBy("year", NAME).agg(
        side(1, "c").cast(MONEY).alias("c0"), side(0, "c").cast(MONEY).alias("c1"),
        side(1, "q").alias("q0"), side(0, "q").alias("q1"),
        F.max("lag").alias("before"), F.min("lag").alias("now"))
    pairs = pairs.select("*", F.sum("q0").over(year).alias("all0"), F.sum("q1").over(year).alias("all1"),
                         ((F.max("before").over(year) == 1) & (F.min("now").over(year) == 0)).alias("both"))
    growth, price = fdiv(F.col("all1"), F.col("all0")), fdiv(F.col("c0"), F.col("q0"))
    change = (F.col("c1") - F.col("c0")).cast(MONEY)
    known = F.col("q0") != 0
    return pairs.where("both").select(
        "year", NAME, change.alias("cost_change"),
        F.when(known, F.col("c0").cast("double") * (growth - 1)).otherwise(0.0).alias("volume_effect"),
        F.when(known, price * (F.col("q1") - F.col("q0") * growth)).otherwise(change.cast("double")).alias("mix_effect"),
        F.when(known, F.col("c1").cast("double") - price * F.col("q1")).otherwise(0.0).alias("price_effect"))


def region_cost_gap_causes(staged: DataFrame) -> DataFrame:
    """How far mix and prices move each region's cost per item from the national one."""
    sums = checkpointed(staged.groupBy("region_name", NAME).agg(F.sum("nic").alias("c"), F.sum("items").alias("q")))
    substance = Window.partitionBy(NAME)
    price = fdiv(F.sum("c").over(substance), F.sum("q").over(substance))
    regions = sums.withColumn("expected", F.col("q") * price).groupBy("region_name").agg(
        F.sum("c").alias("c"), F.sum("q").alias("q"), F.coalesce(F.sum("expected"), F.lit(0.0)).alias("expected"))
    national = sums.select(fdiv(F.sum("c"), F.sum("q"))).scalar()
    return regions.select("region_name", fdiv(F.col("c"), F.col("q")).alias("cpi"), national.alias("national_cpi"),
                          fdiv(F.col("expected"), F.col("q")).alias("expected_cpi")).select(
        "*", (F.col("expected_cpi") - F.col("national_cpi")).alias("mix_effect"),
        (F.col("cpi") - F.col("expected_cpi")).alias("price_effect"))


def unit_cost_anomalies(staged: DataFrame) -> DataFrame:
    """Region-months whose cost per item lies over 1.5 quartile ranges outside the quartiles of its year."""
    rows = staged.where("items > 0").withColumn("cpi", fdiv(F.col("nic"), F.col("items")))
    quartiles = F.percentile("cpi", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    rows = rows.withColumn("q", quartiles.over(Window.partitionBy(NAME, "year")))
    reach = (F.col("q")[2] - F.col("q")[0]) * 1.5
    low, high = F.col("q")[0] - reach, F.col("q")[2] + reach
    # Values a rounding error away from a bound are not outside it.
    direction = (F.when(F.col("cpi") - high > F.abs(high) * 1e-9, "high")
                 .when(low - F.col("cpi") > F.abs(low) * 1e-9, "low"))
    return rows.withColumn("direction", direction).where("direction IS NOT NULL").select(
        *GRAIN, "items", "nic", "cpi", F.col("q")[1].alias("median_cpi"), "direction",
        (F.col("nic").cast("double") - F.col("items") * F.col("q")[1]).alias("excess_cost"))


def reconcile_facts(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Keys on which stored facts (see ``star_view``) and staged rows differ, with both values.

    Of stored rows with the same key only the one with the lowest id counts.
    """
    first = stored.groupBy(*GRAIN).agg(F.min(F.struct(
        F.col("prescription_id").isNull().alias("no_id"), "prescription_id", "items", "nic")).alias("stored"))
    both = first.withColumn("staged", F.lit(None).cast("struct<items:bigint,nic:decimal(18,2)>")).unionByName(
        staged.select(*GRAIN, F.struct("items", "nic").alias("staged")), allowMissingColumns=True)
    both = both.groupBy(*GRAIN).agg(F.max("stored").alias("stored"), F.max("staged").alias("staged"))
    same = F.col("stored.items").eqNullSafe(F.col("staged.items")) & F.col("stored.nic").eqNullSafe(F.col("staged.nic"))
    status = (F.when(F.col("stored").isNull(), "new").when(F.col("staged").isNull(), "gone").when(~same, "changed"))

    def change(value: str) -> Column:
        return F.coalesce(f"staged.{value}", F.lit(0)) - F.coalesce(f"stored.{value}", F.lit(0))

    return both.withColumn("status", status).where("status IS NOT NULL").select(
        *GRAIN, "status", F.col("stored.items").alias("stored_items"), F.col("staged.items").alias("staged_items"),
        change("items").cast("bigint").alias("items_change"), F.col("stored.nic").alias("stored_nic"),
        F.col("staged.nic").alias("staged_nic"), change("nic").cast(DecimalType(18, 2)).alias("nic_change"))


def month_completeness(rows: DataFrame, landing_files: DataFrame, formulary: DataFrame) -> DataFrame:
    """Items and cost known of each month at the end of every UTC day on which some of its rows landed.

    ``rows`` are header-matched landing rows.  They are summed per file and
    month before the arrival times are joined.  Files without an arrival time
    count as there from the start.
    """
    kept = keep_listed(clean_rows(dedupe_lines(rows)), formulary)
    sums = kept.groupBy("path", "year_month").agg(
        F.sum(parse_number("items")).alias("items"), F.sum(parse_number("nic")).alias("nic"))
    day = F.date_from_unix_date(F.floor(F.unix_timestamp("arrived_at") / 86400).cast("int"))
    arrivals = landing_files.groupBy("path").agg(F.min("arrived_at").alias("arrived_at"))
    daily = derive_period(sums.join(arrivals, "path")).groupBy("year_month", day.alias("arrived_on")).agg(
        F.sum("items").alias("items"), F.sum("nic").alias("nic"))
    month = Window.partitionBy("year_month")
    so_far = month.orderBy("arrived_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = daily.select("year_month", "arrived_on", *(
        F.sum(c).over(w).cast("double").alias(f"{c}{suffix}")
        for c in ("items", "nic") for w, suffix in ((so_far, ""), (month, "_all"))))
    last_day = F.last_day(F.to_date("year_month", "yyyy-MM"))
    return known.select(
        "year_month", "arrived_on", F.datediff("arrived_on", last_day).alias("days_after_month_end"), "items", "nic",
        *((fdiv(F.col(c), F.col(f"{c}_all")) * 100).alias(f"{c}_pct") for c in ("items", "nic")))
