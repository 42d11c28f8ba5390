"""Star schema on Parquet: dimensions, fact, idempotent loads and constraint checks.

A store is a folder with ``dim_date``, ``dim_region``, ``dim_drug`` and
``fact_prescription`` (partitioned by ``date_id``).  Loads append new
dimension members before facts.  Insert mode keeps the first stored value
of a key; replace mode rewrites only the fact partitions that staged rows
touch, through dynamic partition overwrite from a checkpointed copy, so a
failed task or a re-run never leaves a half-written or doubled table.

Dimension ids: new members get ``max(stored id) + row_number()`` in natural
key order.  New members per load are bounded by the calendar and the
region and substance lists, not by row volume.  Fact ids of new keys are
packed from the three dimension ids above the stored maximum, so no global
sort of fact rows is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.types import DecimalType

from rxstat.session import checkpointed
from rxstat.sources.tables import DIM_DATE, DIM_DRUG, DIM_REGION, FACT

DIMENSIONS = {
    DIM_DATE: ("date_id", "year_month"),
    DIM_REGION: ("region_id", "region_name"),
    DIM_DRUG: ("drug_id", "bnf_chemical_substance"),
}
FACT_KEY = ["date_id", "region_id", "drug_id"]
NIC_TYPE = DecimalType(12, 2)
FACT_SCHEMA = ("prescription_id long, region_id long, drug_id long, items long, nic decimal(12,2), "
               "date_id long")


@dataclass
class LoadReport:
    """Row counts of one load."""

    new_dates: int
    new_regions: int
    new_drugs: int
    facts_inserted: int
    facts_skipped: int
    facts_replaced: int
    staged_unresolved: int


def store_table(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def read_store(spark: SparkSession, store: str, name: str) -> DataFrame:
    reader = spark.read
    if name == FACT:
        # A fact table without rows has no file to take the schema from.
        reader = reader.schema(FACT_SCHEMA)
    return reader.parquet(store_table(store, name))


def init_store(tables: dict[str, DataFrame], store: str) -> None:
    """Write a store from existing dimension and fact tables (e.g. an export)."""
    for name in (DIM_DATE, DIM_REGION, DIM_DRUG):
        tables[name].write.mode("errorifexists").parquet(store_table(store, name))
    (tables[FACT].select("prescription_id", *FACT_KEY, "items", F.col("nic").cast(NIC_TYPE))
     .write.mode("errorifexists").partitionBy("date_id").parquet(store_table(store, FACT)))


def create_store(spark: SparkSession, store: str) -> None:
    """Write empty dimension and fact tables."""
    schemas = {DIM_DATE: "date_id long, year_month string, year int, month int, month_name string",
               DIM_REGION: "region_id long, region_name string",
               DIM_DRUG: "drug_id long, bnf_chemical_substance string", FACT: FACT_SCHEMA}
    init_store({name: spark.createDataFrame([], schema) for name, schema in schemas.items()}, store)


def date_members(staged: DataFrame) -> DataFrame:
    """Distinct staged months with year, month number and full English month name."""
    month = F.to_date(F.col("year_month"), "yyyy-MM")
    return staged.select("year_month").distinct().select(
        "year_month", F.year(month).cast("int").alias("year"), F.month(month).cast("int").alias("month"),
        F.date_format(month, "MMMM").alias("month_name"))


def new_members(candidates: DataFrame, existing: DataFrame, id_col: str, key: str) -> DataFrame:
    """Candidates absent from ``existing`` (exact match), with ids above the stored maximum."""
    fresh = candidates.join(existing.select(key), key, "left_anti")
    top = existing.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    w = Window.orderBy(key)
    return fresh.select((top + F.row_number().over(w)).cast("bigint").alias(id_col), *candidates.columns)


def resolve(staged: DataFrame, dates: DataFrame, regions: DataFrame, drugs: DataFrame) -> DataFrame:
    """Staged rows with their three dimension ids (NULL when a lookup misses)."""
    return (staged
            .join(dates.select("date_id", "year_month"), "year_month", "left")
            .join(regions.select("region_id", "region_name"), "region_name", "left")
            .join(drugs.select("drug_id", "bnf_chemical_substance"), "bnf_chemical_substance", "left")
            .select("year_month", "region_name", "bnf_chemical_substance", *FACT_KEY, "items",
                    F.col("nic").cast(NIC_TYPE).alias("nic")))


def _packed_ids(rows: DataFrame, fact: DataFrame) -> Column:
    top = fact.select(F.coalesce(F.max("prescription_id"), F.lit(0))).scalar()
    regions = rows.select(F.max("region_id") + 1).scalar()
    drugs = rows.select(F.max("drug_id") + 1).scalar()
    return (top + 1 + (F.col("date_id") * regions + F.col("region_id")) * drugs + F.col("drug_id")).cast("bigint")


def _append_dims(spark: SparkSession, staged: DataFrame, store: str) -> tuple[int, int, int]:
    candidates = {
        DIM_DATE: date_members(staged),
        DIM_REGION: staged.select("region_name").distinct(),
        DIM_DRUG: staged.select("bnf_chemical_substance").distinct(),
    }
    added = []
    for name, (id_col, key) in DIMENSIONS.items():
        existing = read_store(spark, store, name)
        fresh = new_members(candidates[name], existing, id_col, key)
        fresh = checkpointed(fresh.select(*existing.columns))
        n = fresh.count()
        if n:
            fresh.write.mode("append").parquet(store_table(store, name))
        added.append(n)
    return added[0], added[1], added[2]


def load_star(spark: SparkSession, staged: DataFrame, store: str, mode: str = "insert") -> LoadReport:
    """Load staged rows into the store; ``mode`` is ``insert`` (first write wins) or ``replace``."""
    if mode not in ("insert", "replace"):
        raise ValueError(f"unknown load mode {mode!r}")
    staged = checkpointed(staged)
    new_dates, new_regions, new_drugs = _append_dims(spark, staged, store)
    dates, regions, drugs = (read_store(spark, store, n) for n in (DIM_DATE, DIM_REGION, DIM_DRUG))
    resolved = resolve(staged, dates, regions, drugs)
    complete = F.col("date_id").isNotNull() & F.col("region_id").isNotNull() & F.col("drug_id").isNotNull()
    unresolved = resolved.where(~complete).count()
    rows = resolved.where(complete).select(*FACT_KEY, "items", "nic")
    fact = read_store(spark, store, FACT)
    if mode == "insert":
        fresh = rows.join(fact.select(*FACT_KEY), FACT_KEY, "left_anti")
        fresh = fresh.select(_packed_ids(rows, fact).alias("prescription_id"), *FACT_KEY, "items", "nic")
        fresh = checkpointed(fresh)
        inserted = fresh.count()
        if inserted:
            fresh.write.mode("append").partitionBy("date_id").parquet(store_table(store, FACT))
        total = rows.count()
        return LoadReport(new_dates, new_regions, new_drugs, inserted, total - inserted, 0, unresolved)
    touched = rows.select("date_id").distinct()
    current = fact.join(touched, "date_id", "left_semi")
    merged = (current.alias("s").join(rows.alias("n"), FACT_KEY, "full_outer")
              .select(F.col("s.prescription_id"), *FACT_KEY,
                      F.coalesce(F.col("n.items"), F.col("s.items")).alias("items"),
                      F.coalesce(F.col("n.nic"), F.col("s.nic")).alias("nic"),
                      F.col("s.prescription_id").isNull().alias("_new"),
                      (F.col("n.items").isNotNull() & F.col("s.prescription_id").isNotNull()).alias("_replaced")))
    merged = checkpointed(merged.select(
        F.coalesce(F.col("prescription_id"), _packed_ids(rows, fact)).alias("prescription_id"),
        *FACT_KEY, "items", "nic", "_new", "_replaced"))
    counts = merged.agg(F.count_if("_new").alias("i"), F.count_if("_replaced").alias("r")).first()
    (merged.drop("_new", "_replaced").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date_id")
     .parquet(store_table(store, FACT)))
    return LoadReport(new_dates, new_regions, new_drugs, counts["i"], 0, counts["r"], unresolved)


def fact_by_key(fact: DataFrame, dates: DataFrame, regions: DataFrame, drugs: DataFrame) -> DataFrame:
    """The fact joined to its dimensions, keyed by month, region and substance."""
    return (fact.join(dates.select("date_id", "year_month"), "date_id")
            .join(regions.select("region_id", "region_name"), "region_id")
            .join(drugs.select("drug_id", "bnf_chemical_substance"), "drug_id")
            .select("year_month", "region_name", "bnf_chemical_substance", *FACT_KEY,
                    F.col("items").cast("bigint"), F.col("nic").cast(NIC_TYPE)))


def read_fact_by_key(spark: SparkSession, store: str) -> DataFrame:
    return fact_by_key(*(read_store(spark, store, n) for n in (FACT, DIM_DATE, DIM_REGION, DIM_DRUG)))


def read_full_fact(spark: SparkSession, store: str) -> DataFrame:
    """The stored fact with its ids and everything the dimensions say about each row."""
    fact, dates, regions, drugs = (read_store(spark, store, n) for n in (FACT, DIM_DATE, DIM_REGION, DIM_DRUG))
    return fact.join(dates, "date_id").join(regions, "region_id").join(drugs, "drug_id").select(
        "prescription_id", *FACT_KEY, "year_month", "year", "month", "month_name", "region_name",
        "bnf_chemical_substance", "items", "nic")


def star_view(fact: DataFrame, dates: DataFrame, regions: DataFrame, drugs: DataFrame) -> DataFrame:
    """Fact rows whose three ids all exist, with month, year, names and measures."""
    return (fact.join(dates.select("date_id", "year_month", "year", "month_name"), "date_id")
            .join(regions.select("region_id", "region_name"), "region_id")
            .join(drugs.select("drug_id", "bnf_chemical_substance"), "drug_id")
            .select("prescription_id", "year_month", F.col("year").cast("int"), "month_name", "region_name",
                    "bnf_chemical_substance", F.col("items").cast("bigint"), F.col("nic").cast(NIC_TYPE)))


def _violations(df: DataFrame, table: str, rule: str, column: str, key: Column, bad: Column) -> DataFrame:
    return (df.where(bad).groupBy(key.cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.lit(column).alias("column_name"), "key_value", F.col("rows").cast("bigint")))


def _repeated(df: DataFrame, table: str, rule: str, column: str, key: Column) -> DataFrame:
    counted = df.where(key.isNotNull()).groupBy(key.cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).alias("rows"))
    return (counted.where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.lit(column).alias("column_name"), "key_value", F.col("rows").cast("bigint")))


def _null_violations(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL counts of all ``columns`` in one pass over ``df``, one row per column with NULLs."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = counts.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, rows)"))
    return long.where(F.col("rows") > 0).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), "column_name",
        F.lit(None).cast("string").alias("key_value"), F.col("rows").cast("bigint"))


PRIMARY_KEYS = {DIM_DATE: "date_id", DIM_REGION: "region_id", DIM_DRUG: "drug_id",
                FACT: "prescription_id", "forecast_store": "forecast_id"}
UNIQUE_KEYS = {DIM_DATE: "year_month", DIM_REGION: "region_name", DIM_DRUG: "bnf_chemical_substance",
               "forecast_store": "year_month"}
MAX_LENGTHS = [(DIM_DATE, "year_month", 7), (DIM_DATE, "month_name", 10), (DIM_REGION, "region_name", 100),
               (DIM_DRUG, "bnf_chemical_substance", 200), ("forecast_store", "year_month", 7)]
NULLABLE = {"forecast_store": {"actual_items", "actual_nic", "actual_cpi"}}


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of keys, references, non-null rules and text lengths, one row per offending value."""
    parts = []
    for table, pk in PRIMARY_KEYS.items():
        df = tables[table]
        parts.append(_violations(df, table, "primary_key", pk, F.col(pk), F.col(pk).isNull()))
        parts.append(_repeated(df, table, "primary_key", pk, F.col(pk)))
    for table, key in UNIQUE_KEYS.items():
        parts.append(_repeated(tables[table], table, "unique", key, F.col(key)))
    fact = tables[FACT]
    parts.append(_repeated(fact, FACT, "unique", "date_id,region_id,drug_id",
                           F.when(F.col("date_id").isNotNull() & F.col("region_id").isNotNull()
                                  & F.col("drug_id").isNotNull(),
                                  F.concat_ws(",", *[F.col(c).cast("string") for c in FACT_KEY]))))
    for dim, (id_col, _) in DIMENSIONS.items():
        missing = fact.where(F.col(id_col).isNotNull()).join(tables[dim].select(id_col), id_col, "left_anti")
        parts.append(_violations(missing, FACT, "foreign_key", id_col, F.col(id_col), F.lit(True)))
    for table, df in tables.items():
        parts.append(_null_violations(df, table, [c for c in df.columns if c not in NULLABLE.get(table, set())]))
    for table, column, limit in MAX_LENGTHS:
        parts.append(_violations(tables[table], table, "length", column, F.col(column),
                                 F.length(column) > limit))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
