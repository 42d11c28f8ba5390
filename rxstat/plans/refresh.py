"""The monthly run: combine, stage, forecast, load the star schema and the forecast table.

Steps run in order and the first failure stops the run (later steps do not
run).  Staging also writes the quarantine of removed rows next to the staged
table.  Each step writes its output before the next reads it, which also
cuts the lineage between steps.  Re-running with the same input rewrites
the same intermediate tables and inserts nothing new into the store.
"""

from __future__ import annotations

import json
import logging
import time
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from rxstat.operators import forecasting as fc
from rxstat.operators import staging, star
from rxstat.session import checkpointed, new_run_dir
from rxstat.sources import landing
from rxstat.sources.tables import FORECAST_STORE, FORMULARY, LANDING_FILES, RAW_ROWS, read_table

log = logging.getLogger(__name__)

CHANGEPOINT = "2022-01-01"
PERIODS = 12


@dataclass
class StepReport:
    step: str
    seconds: float
    rows: int


class RefreshFailed(RuntimeError):
    """A step of the monthly run failed; later steps did not run."""


def _run_step(reports: list[StepReport], name: str, fn) -> int:
    start = time.time()
    try:
        rows = int(fn())
    except Exception as exc:
        raise RefreshFailed(f"monthly run stopped at step {name!r}") from exc
    reports.append(StepReport(name, round(time.time() - start, 3), rows))
    log.info("step %s: %s rows in %.1fs", name, rows, reports[-1].seconds)
    return rows


def monthly_refresh_run(spark: SparkSession, root: str, store: str, work: str) -> tuple[DataFrame, list[StepReport]]:
    """One monthly run against ``store``; intermediate tables go under ``work``."""
    reports: list[StepReport] = []
    formulary = read_table(spark, root, FORMULARY)

    def combine() -> int:
        combined = landing.combine_landing_files(read_table(spark, root, RAW_ROWS),
                                                 read_table(spark, root, LANDING_FILES))
        combined.write.mode("overwrite").parquet(f"{work}/combined")
        return spark.read.parquet(f"{work}/combined").count()

    def stage() -> int:
        combined = spark.read.parquet(f"{work}/combined")
        staged = staging.stage(combined, formulary, deduped=True)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy("year").parquet(f"{work}/staged")
        staging.staging_rejects(combined, formulary, deduped=True).write.mode("overwrite").parquet(f"{work}/rejects")
        return spark.read.parquet(f"{work}/staged").count()

    def staged_table() -> DataFrame:
        return spark.read.parquet(f"{work}/staged").select(*staging.STAGED_COLUMNS)

    def forecast() -> int:
        series = fc.monthly_series(staged_table())
        table = fc.forecast_table(series, fc.fit_forecast(series, (), PERIODS, CHANGEPOINT, clip=False))
        table.write.mode("overwrite").parquet(f"{work}/forecast")
        return spark.read.parquet(f"{work}/forecast").count()

    def load_star() -> int:
        report = star.load_star(spark, staged_table(), store, "insert")
        return report.facts_inserted

    def load_forecast() -> int:
        incoming = spark.read.parquet(f"{work}/forecast")
        if incoming.isEmpty():
            return 0
        target = star.store_table(store, FORECAST_STORE)
        fresh = checkpointed(fc.insert_absent_months(incoming, spark.read.parquet(target)))
        inserted = fresh.count()
        if inserted:
            fresh.select(*spark.read.parquet(target).columns).write.mode("append").parquet(target)
        return inserted

    for name, fn in [("combine", combine), ("stage", stage), ("forecast", forecast),
                     ("load_star", load_star), ("load_forecast", load_forecast)]:
        _run_step(reports, name, fn)
    spark.createDataFrame([asdict(r) for r in reports]).coalesce(1).write.mode("overwrite") \
        .json(f"{work}/report")
    log.info("monthly run: %s", json.dumps([asdict(r) for r in reports]))
    return star.read_fact_by_key(spark, store), reports


def open_refresh_store(spark: SparkSession, root: str, run_dir: str) -> str:
    """A writable store seeded with the star schema and forecast table stored under ``root``."""
    store = f"{run_dir}/store"
    star.init_store({n: read_table(spark, root, n) for n in
                     ("dim_date", "dim_region", "dim_drug", "fact_prescription")}, store)
    read_table(spark, root, FORECAST_STORE).write.mode("errorifexists") \
        .parquet(star.store_table(store, FORECAST_STORE))
    return store


def monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Entry point of the monthly run; returns the fact after the load, keyed by month, region, substance."""
    run = new_run_dir(spark, "monthly_refresh")
    store = open_refresh_store(spark, root, run)
    fact, _ = monthly_refresh_run(spark, root, store, f"{run}/work")
    return fact
