"""Jobs on unit costs: their spread, and what drives them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstat.functions.numeric import parse_number
from rxstat.functions.text import is_missing, strip_ws
from rxstat.operators.distributions import box_figures
from rxstat.operators import price_breaks as breaks
from rxstat.operators import switching
from rxstat.operators.effects import factor_effects
from rxstat.plans.inputs import landing_rows, staged_rows
from rxstat.plans.sqlbits import WITH_STAGED
from rxstat.session import new_run_dir
from rxstat.sources.landing import dedupe_lines
from rxstat.sources.tables import FORMULARY, read_table


def price_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures and a histogram of the price per item of every substance, over all raw lines.

    The outlying lines are written beside the figures, with path, line number and price.
    """
    run = new_run_dir(spark, "price_distributions")
    fields = ["bnf_chemical_substance", "items", "nic"]
    lines = dedupe_lines(landing_rows(spark, root).select("path", "line_no", *fields))
    for field in fields:
        lines = lines.where(~is_missing(field))
    price = parse_number("nic").cast("double") / parse_number("items").cast("double")
    lines.where(parse_number("items") > 0).select(
        strip_ws("bnf_chemical_substance").alias("bnf_chemical_substance"), "path", "line_no", price.alias("value")
    ).write.parquet(f"{run}/prices")
    figures, outlying = box_figures(spark.read.parquet(f"{run}/prices"), "bnf_chemical_substance")
    outlying.withColumnRenamed("value", "price").write.parquet(f"{run}/outlying_lines")
    return figures.select("bnf_chemical_substance", "n", F.col("min").alias("min_price"), "q1", "median", "q3",
                          F.col("max").alias("max_price"), "whisker_low", "whisker_high", "outliers", "bins")


def unit_cost_effects(spark: SparkSession, root: str) -> DataFrame:
    """How much each substance, region and year by itself raises or lowers the cost per item."""
    rows = staged_rows(spark, root).where("items > 0").withColumn(
        "unit_cost", F.col("nic").cast("double") / F.col("items"))
    return factor_effects(rows, {"substance": "bnf_chemical_substance", "region": "region_name", "year": "year"}, "unit_cost")


def price_breaks(spark: SparkSession, root: str) -> DataFrame:
    """When each substance's price level shifted for good, and what the shift has saved since."""
    return breaks.price_breaks(staged_rows(spark, root))


def switch_savings(spark: SparkSession, root: str) -> DataFrame:
    """What each region would save a year by moving a tenth of a substance's items to equivalents."""
    return switching.switch_savings(staged_rows(spark, root), read_table(spark, root, FORMULARY))


SWITCH_SAVINGS_SQL = WITH_STAGED + """
, sums AS (SELECT region_name, bnf_chemical_substance, SUM(items) AS items, SUM(nic) AS nic FROM staged
           WHERE year = (SELECT MAX(year) FROM staged) GROUP BY ALL),
classes AS (SELECT bnf_chemical_substance, arg_min(drug_class, substance_id) AS drug_class FROM formulary GROUP BY ALL),
others AS (SELECT c.bnf_chemical_substance, SUM(s.nic) / NULLIF(SUM(s.items), 0) AS equivalent_cpi
           FROM classes c JOIN classes o ON c.drug_class = o.drug_class AND c.drug_class <> 'other'
                AND c.bnf_chemical_substance <> o.bnf_chemical_substance
           JOIN sums s ON s.bnf_chemical_substance = o.bnf_chemical_substance GROUP BY ALL)
SELECT region_name, bnf_chemical_substance, CAST(items AS BIGINT) AS items, nic, equivalent_cpi,
       0.1 * (nic - items * equivalent_cpi) AS saving
FROM sums LEFT JOIN others USING (bnf_chemical_substance)
"""
