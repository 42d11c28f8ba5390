"""Staging: clean landing rows, keep allow-listed substances, sum to the grain.

The staged grain is month x region x substance.  Copies of lines are removed
first, which shuffles only files that hold some; partial aggregation then
shrinks the kept rows map-side before the shuffle on the grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxstat.functions.joins import broadcast_if_small
from rxstat.functions.numeric import half_even, parse_number
from rxstat.functions.text import REQUIRED_FIELDS, is_missing, missing_list, present, strip_ws, title_case
from rxstat.sources.landing import dedupe_lines

GRAIN = ["year_month", "region_name", "bnf_chemical_substance"]
STAGED_COLUMNS = ["year", "year_month", "region_name", "bnf_chemical_substance", "items", "nic"]


def allow_list(formulary: DataFrame) -> DataFrame:
    """Distinct allowed substance names (exact, case-sensitive).

    A formulary holds a few dozen names, so it is broadcast after a row-count
    check; a larger list would be joined by the planner's own choice.
    """
    return broadcast_if_small(formulary.select("bnf_chemical_substance").distinct())


def _listed_names(formulary: DataFrame) -> DataFrame:
    return broadcast_if_small(formulary.select(F.col("bnf_chemical_substance").alias("_substance"))
                              .distinct().withColumn("_listed", F.lit(True)))


def complete_rows(rows: DataFrame) -> DataFrame:
    """Rows with none of the required fields missing (NULL or a missing token)."""
    cond = None
    for c in REQUIRED_FIELDS:
        ok = ~is_missing(c)
        cond = ok if cond is None else cond & ok
    return rows.where(cond)


def clean_rows(rows: DataFrame) -> DataFrame:
    """Drop rows missing a required field, then strip region and substance.

    Stripping never turns a present value into a missing one, so the filter
    runs on the raw text first and the cleaning expressions only see kept rows.
    """
    return complete_rows(rows).select(
        "path", "line_no", "year_month",
        strip_ws("region_name").alias("region_name"),
        strip_ws("bnf_chemical_substance").alias("bnf_chemical_substance"),
        "items", "nic")


def keep_listed(rows: DataFrame, formulary: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Rows whose substance is exactly a formulary name.

    ``listed`` may pass an allow-list already prepared by :func:`allow_list`,
    so repeated calls (one per stream batch) skip its size check.
    """
    names = listed if listed is not None else allow_list(formulary)
    return rows.join(names, "bnf_chemical_substance", "left_semi")


def derive_period(df: DataFrame, month_col: str = "year_month") -> DataFrame:
    """``202101`` -> year 2021 and ``2021-01``; a malformed month raises, whatever the ANSI setting."""
    text = F.col(month_col)
    parsed = F.try_to_date(text, "yyyyMM")
    month = F.when(text.isNotNull() & (parsed.isNull() | ~text.rlike(r"^[0-9]{6}$")),
                   F.raise_error(F.concat(F.lit("malformed month: "), text)).cast("date")).otherwise(parsed)
    return (df.withColumn("year", F.year(month).cast("int"))
              .withColumn(month_col, F.date_format(month, "yyyy-MM")))


def sum_to_grain(rows: DataFrame, *by: str) -> DataFrame:
    """Exact sums of items and NIC per raw month, title-cased region and substance.

    Rows are first summed per region spelling; title case then runs on those
    few keys instead of every row, and a second, small aggregation merges
    spellings that title-case alike.  Decimal sums regroup exactly.  Columns
    named in ``by`` keep their rows apart.
    """
    spelled = (rows.groupBy(*by, "year_month", "region_name", "bnf_chemical_substance")
               .agg(F.sum(parse_number("items")).alias("items_sum"),
                    F.sum(parse_number("nic")).alias("nic_sum")))
    return (spelled.groupBy(*by, "year_month", title_case(F.col("region_name")).alias("region_name"),
                            "bnf_chemical_substance")
            .agg(F.sum("items_sum").alias("items_sum"), F.sum("nic_sum").alias("nic_sum")))


def conform(sums: DataFrame, *by: str) -> DataFrame:
    """Truncate summed items, round summed NIC half to even, order the columns."""
    return derive_period(sums).select(
        *by, "year", "year_month", "region_name", "bnf_chemical_substance",
        F.col("items_sum").cast("bigint").alias("items"),
        half_even(F.col("nic_sum"), 2).cast(DecimalType(18, 2)).alias("nic"))


def stage(rows: DataFrame, formulary: DataFrame, deduped: bool = False,
          listed: DataFrame | None = None) -> DataFrame:
    """Staged rows from header-matched landing rows.

    Copies of a line may still be present unless ``deduped`` says the rows
    are already one per (path, line_no).
    """
    lines = rows if deduped else dedupe_lines(rows)
    return conform(sum_to_grain(keep_listed(clean_rows(lines), formulary, listed)))


def stage_audit(rows: DataFrame, formulary: DataFrame) -> DataFrame:
    """Row counts of one staging run: loaded, dropped, filtered, kept and staged.

    All rows are read once, to count them per raw month, region and substance; every figure comes from
    these few counts.
    """
    lines = dedupe_lines(rows).withColumn("_missing", F.greatest(*[is_missing(c) for c in REQUIRED_FIELDS]))
    keys = {"year_month": F.col("year_month"), "region_name": strip_ws("region_name"),
            "_substance": strip_ws("bnf_chemical_substance")}
    groups = lines.groupBy("_missing", *[F.when(~F.col("_missing"), key).alias(name) for name, key in keys.items()]).agg(
        F.count(F.lit(1)).alias("_n"))
    n, kept = F.col("_n"), ~F.col("_missing") & F.col("_listed").isNotNull()
    staged = F.struct("year_month", title_case("region_name"), "_substance")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, n)), F.lit(0))

    return groups.join(_listed_names(formulary), "_substance", "left").agg(
        total(F.lit(True)).alias("rows_loaded"),
        total(F.col("_missing")).alias("rows_dropped"),
        total(~F.col("_missing") & F.col("_listed").isNull()).alias("rows_filtered"),
        total(kept).alias("rows_kept"),
        F.count_distinct(F.when(kept, staged)).alias("staged_rows"),
        F.count_distinct(F.when(kept, F.col("_substance"))).alias("distinct_drugs"))


def staging_rejects(rows: DataFrame, formulary: DataFrame, deduped: bool = False) -> DataFrame:
    """Rows staging does not keep, with the reason ('missing' or 'not_listed')."""
    lines = rows if deduped else dedupe_lines(rows)
    tagged = (lines
              .withColumn("missing_columns", missing_list(REQUIRED_FIELDS))
              .withColumn("_substance", strip_ws(F.col("bnf_chemical_substance")))
              .join(_listed_names(formulary), "_substance", "left"))
    reason = (F.when(F.size("missing_columns") > 0, F.lit("missing"))
               .when(F.col("_listed").isNull(), F.lit("not_listed")))
    return (tagged.select("path", "line_no", reason.alias("reason"), "missing_columns")
            .where(F.col("reason").isNotNull()))


def explore_rows(rows: DataFrame, formulary: DataFrame) -> DataFrame:
    """Exploratory staging: no stripping or case change; missing numbers ignored.

    Region and substance are kept exactly as written, so padded spellings form
    their own groups.  Items sum the parsed values (0 when none); cost is the
    unrounded NIC sum as a double.
    """
    keys_present = ~is_missing("year_month") & ~is_missing("region_name") & ~is_missing("bnf_chemical_substance")
    cleaned = dedupe_lines(rows).where(keys_present).select(
        "path", "line_no", "year_month", "region_name", "bnf_chemical_substance",
        present("items").alias("items"), present("nic").alias("nic"))
    kept = keep_listed(cleaned, formulary)
    sums = (kept.groupBy("year_month", "region_name", "bnf_chemical_substance")
            .agg(F.sum(parse_number("items")).alias("items_sum"),
                 F.sum(parse_number("nic")).alias("nic_sum")))
    return derive_period(sums).select(
        "year", "year_month", "region_name", "bnf_chemical_substance",
        F.coalesce(F.col("items_sum"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.col("nic_sum").cast("double"), F.lit(0.0)).alias("cost"))
