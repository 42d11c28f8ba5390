"""Jobs that explain cost changes, find unusual values and follow up corrected or late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxstat.operators import causes
from rxstat.plans.inputs import landing_rows, staged_rows
from rxstat.plans.sqlbits import WITH_STAGED
from rxstat.plans.star import stored_star_view
from rxstat.sources.tables import FORMULARY, LANDING_FILES, read_table


def cost_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each year's change in national cost per substance by volume, mix and price."""
    return causes.cost_change_drivers(staged_rows(spark, root))


def region_cost_gap_causes(spark: SparkSession, root: str) -> DataFrame:
    """Whether a region's cost per item differs through its mix of substances or through prices."""
    return causes.region_cost_gap_causes(staged_rows(spark, root))


def unit_cost_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a substance's cost per item in a region left its usual range."""
    return causes.unit_cost_anomalies(staged_rows(spark, root))


def reconcile_stored_facts(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts that the landing files no longer confirm."""
    return causes.reconcile_facts(stored_star_view(spark, root), staged_rows(spark, root))


def month_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How complete each month's items and cost were as its files landed."""
    return causes.month_completeness(landing_rows(spark, root), read_table(spark, root, LANDING_FILES),
                                     read_table(spark, root, FORMULARY))


REGION_COST_GAP_CAUSES_SQL = WITH_STAGED + """
, p AS (SELECT bnf_chemical_substance, CAST(SUM(nic) AS DOUBLE) / NULLIF(SUM(items), 0) AS price FROM staged GROUP BY 1),
r AS (SELECT region_name, CAST(SUM(nic) AS DOUBLE) / NULLIF(SUM(items), 0) AS cpi,
             COALESCE(SUM(items * price), 0) / NULLIF(SUM(items), 0) AS expected_cpi
      FROM staged JOIN p USING (bnf_chemical_substance) GROUP BY 1),
n AS (SELECT CAST(SUM(nic) AS DOUBLE) / NULLIF(SUM(items), 0) AS national_cpi FROM staged)
SELECT region_name, cpi, national_cpi, expected_cpi, expected_cpi - national_cpi AS mix_effect,
       cpi - expected_cpi AS price_effect FROM r, n
"""

UNIT_COST_ANOMALIES_SQL = WITH_STAGED + """
, c AS (SELECT *, CAST(nic AS DOUBLE) / items AS cpi FROM staged WHERE items > 0),
q AS (SELECT bnf_chemical_substance, year, quantile_cont(cpi, 0.25) AS q1, quantile_cont(cpi, 0.5) AS median_cpi,
             quantile_cont(cpi, 0.75) AS q3 FROM c GROUP BY 1, 2),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM c JOIN q USING (bnf_chemical_substance, year))
SELECT year_month, region_name, bnf_chemical_substance, items, nic, cpi, median_cpi,
       CASE WHEN cpi > high THEN 'high' ELSE 'low' END AS direction, CAST(nic AS DOUBLE) - items * median_cpi AS excess_cost
FROM b WHERE cpi - high > abs(high) * 1e-9 OR low - cpi > abs(low) * 1e-9
"""
