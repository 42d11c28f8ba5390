"""The stored tables as SQL views, and the whole set of reports on them in one table.

After :func:`offer_views`, ``spark.sql`` knows the stored tables as ``dates``, ``regions``, ``drugs``,
``prescriptions`` and ``forecast``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rxstat.operators import forecast_reports, reports
from rxstat.plans.reports import BASE_YEAR, FOCUS_DRUG, LATEST_YEAR
from rxstat.session import checkpointed
from rxstat.sources.tables import DIM_DATE, DIM_DRUG, DIM_REGION, FACT, FORECAST_STORE, read_table

VIEWS = {"dates": DIM_DATE, "regions": DIM_REGION, "drugs": DIM_DRUG, "prescriptions": FACT, "forecast": FORECAST_STORE}

# Stored facts with their month, region and substance; facts without one of the three are left out.
FACTS_SQL = """
SELECT CAST(d.year AS INT) AS year, d.year_month, r.region_name, g.bnf_chemical_substance, p.items, p.nic
FROM prescriptions p JOIN dates d ON p.date_id = d.date_id JOIN regions r ON p.region_id = r.region_id
JOIN drugs g ON p.drug_id = g.drug_id
"""


def offer_views(spark: SparkSession, root: str) -> None:
    """Make the stored tables under ``root`` known to SQL in this session."""
    for view, table in VIEWS.items():
        read_table(spark, root, table).createOrReplaceTempView(view)


def long_form(name: str, report: DataFrame, *key: str) -> DataFrame:
    """One row per report row and numeric column outside its key."""
    numbers = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name not in key]
    cells = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers))
    row = F.concat_ws("|", *(F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key))
    return report.select(F.lit(name).alias("report"), row.alias("row_key"), F.inline(cells))


def stored_report_pack(spark: SparkSession, root: str) -> DataFrame:
    """All reports on the stored star schema and forecast, as report, row, measure and value."""
    offer_views(spark, root)
    facts, forecast = checkpointed(spark.sql(FACTS_SQL)), spark.table("forecast")
    drug = "bnf_chemical_substance"
    pack = [
        long_form("overall_totals", reports.overall_totals(facts)),
        long_form("annual_totals", reports.annual_totals(facts), "year"),
        long_form("annual_mean_monthly_cost", reports.annual_mean_monthly_cost(facts), "year"),
        long_form("annual_monthly_cost_range", reports.annual_monthly_cost_range(facts), "year"),
        long_form("monthly_totals", reports.monthly_totals(facts), "year_month"),
        long_form("monthly_cost_yoy", reports.monthly_cost_yoy(facts), "year_month"),
        long_form("top_drugs_by_items", reports.top_drugs_by_items(facts, 10), drug),
        long_form("top_drugs_by_cost", reports.top_drugs_by_cost(facts, 10), drug),
        long_form("drug_shares", reports.drug_shares(facts), drug),
        long_form("top_drug_annual_trend", reports.top_drug_annual_trend(facts, 5), "year", drug),
        long_form("region_annual", reports.region_annual(facts), "region_name", "year"),
        long_form("region_change", reports.region_change(facts, BASE_YEAR, LATEST_YEAR), "region_name"),
        long_form("region_monthly", reports.region_monthly(facts), "year_month", "region_name"),
        long_form("drug_summary", reports.drug_summary(facts, FOCUS_DRUG)),
        long_form("drug_annual", reports.drug_annual(facts, FOCUS_DRUG), "year"),
        long_form("drug_monthly", reports.drug_monthly(facts, FOCUS_DRUG), "year_month"),
        long_form("drug_by_region", reports.drug_by_region(facts, FOCUS_DRUG), "region_name"),
        long_form("drug_cost_vs_average", reports.drug_cost_vs_average(facts, 10), drug),
        long_form("forecast_full", forecast_reports.forecast_full(forecast), "year_month"),
        long_form("forecast_forward", forecast_reports.forecast_forward(forecast), "year_month"),
        long_form("forecast_summary", forecast_reports.forecast_summary(forecast)),
        long_form("forecast_fit_error", forecast_reports.forecast_fit_error(forecast), "year_month"),
    ]
    return reduce(DataFrame.unionByName, pack)
