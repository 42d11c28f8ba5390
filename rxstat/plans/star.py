"""Star-schema jobs: load, replace-mode reload, the stored view and constraint checks.

The stored star schema of ``root`` is copied into a fresh store below the
cluster's shared folder (``spark.checkpoint.dir``); the load then runs
against that store, leaving the source tables untouched.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from rxstat.operators import star
from rxstat.plans.inputs import staged_rows
from rxstat.plans.sqlbits import WITH_STAGED
from rxstat.session import new_run_dir
from rxstat.sources.tables import FORECAST_STORE, STAR_TABLES, read_table


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in STAR_TABLES}


def open_store(spark: SparkSession, root: str, job: str) -> str:
    """A fresh writable store seeded with the star schema stored under ``root``."""
    store = new_run_dir(spark, job) + "/store"
    star.init_store(stored_tables(spark, root), store)
    return store


def _load(spark: SparkSession, root: str, store: str, mode: str) -> None:
    """Load the staged rows and keep the counts of the load beside the tables, in ``load_report``."""
    report = star.load_star(spark, staged_rows(spark, root), store, mode)
    spark.createDataFrame([asdict(report)]).write.mode("append").parquet(star.store_table(store, "load_report"))


def first_star_load(spark: SparkSession, root: str) -> DataFrame:
    """First run into an empty store: create the tables, load all staged rows, return the whole fact."""
    store = new_run_dir(spark, "first_star_load") + "/store"
    star.create_store(spark, store)
    _load(spark, root, store, "insert")
    return star.read_full_fact(spark, store)


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Insert staged keys absent from the stored star schema; return the fact after the load."""
    store = open_store(spark, root, "load_star_schema")
    _load(spark, root, store, "insert")
    return star.read_fact_by_key(spark, store)


def reload_star_replace(spark: SparkSession, root: str) -> DataFrame:
    """Reload staged rows so corrected values replace stored ones; return the fact after it."""
    store = open_store(spark, root, "reload_star_replace")
    _load(spark, root, store, "replace")
    return star.read_fact_by_key(spark, store)


def stored_star_view(spark: SparkSession, root: str) -> DataFrame:
    t = stored_tables(spark, root)
    return star.star_view(t["fact_prescription"], t["dim_date"], t["dim_region"], t["dim_drug"])


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    tables = stored_tables(spark, root)
    tables[FORECAST_STORE] = read_table(spark, root, FORECAST_STORE)
    return star.check_constraints(tables)


STORED_STAR_VIEW_SQL = """
SELECT f.prescription_id, d.year_month, CAST(d.year AS INTEGER) AS year, d.month_name, r.region_name,
       g.bnf_chemical_substance, f.items, CAST(f.nic AS DECIMAL(12,2)) AS nic
FROM fact_prescription f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_region r ON f.region_id = r.region_id
JOIN dim_drug g ON f.drug_id = g.drug_id
"""

_NEW_IDS = """
, nd AS (SELECT DISTINCT year_month FROM staged WHERE year_month NOT IN (SELECT year_month FROM dim_date)),
d AS (SELECT date_id, year_month FROM dim_date UNION ALL
      SELECT (SELECT COALESCE(MAX(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY year_month), year_month FROM nd),
nr AS (SELECT DISTINCT region_name FROM staged WHERE region_name NOT IN (SELECT region_name FROM dim_region)),
r AS (SELECT region_id, region_name FROM dim_region UNION ALL
      SELECT (SELECT COALESCE(MAX(region_id), 0) FROM dim_region) + row_number() OVER (ORDER BY region_name), region_name FROM nr),
ng AS (SELECT DISTINCT bnf_chemical_substance FROM staged
       WHERE bnf_chemical_substance NOT IN (SELECT bnf_chemical_substance FROM dim_drug)),
g AS (SELECT drug_id, bnf_chemical_substance FROM dim_drug UNION ALL
      SELECT (SELECT COALESCE(MAX(drug_id), 0) FROM dim_drug) + row_number() OVER (ORDER BY bnf_chemical_substance),
             bnf_chemical_substance FROM ng),
s AS (SELECT d.date_id, r.region_id, g.drug_id, st.items, CAST(st.nic AS DECIMAL(12,2)) AS nic
      FROM staged st JOIN d ON st.year_month = d.year_month JOIN r ON st.region_name = r.region_name
      JOIN g ON st.bnf_chemical_substance = g.bnf_chemical_substance)
"""

_OUT = """
SELECT d.year_month, r.region_name, g.bnf_chemical_substance, f.date_id, f.region_id, f.drug_id,
       CAST(f.items AS BIGINT) AS items, CAST(f.nic AS DECIMAL(12,2)) AS nic
FROM f JOIN d ON f.date_id = d.date_id JOIN r ON f.region_id = r.region_id JOIN g ON f.drug_id = g.drug_id
"""

LOAD_STAR_SCHEMA_SQL = WITH_STAGED + _NEW_IDS + """
, f AS (SELECT date_id, region_id, drug_id, items, nic FROM fact_prescription UNION ALL
        SELECT * FROM s WHERE (date_id, region_id, drug_id) NOT IN (SELECT (date_id, region_id, drug_id) FROM fact_prescription))
""" + _OUT

RELOAD_STAR_REPLACE_SQL = WITH_STAGED + _NEW_IDS + """
, f AS (SELECT COALESCE(s.date_id, o.date_id) AS date_id, COALESCE(s.region_id, o.region_id) AS region_id,
               COALESCE(s.drug_id, o.drug_id) AS drug_id, COALESCE(s.items, o.items) AS items, COALESCE(s.nic, o.nic) AS nic
        FROM fact_prescription o FULL OUTER JOIN s ON o.date_id = s.date_id AND o.region_id = s.region_id AND o.drug_id = s.drug_id)
""" + _OUT
