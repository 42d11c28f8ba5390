"""Catalog jobs over the stored publisher pages, download log and landing list."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstat.operators import catalog, downloads
from rxstat.session import new_run_dir
from rxstat.sources import manifest, web
from rxstat.sources.tables import DOWNLOAD_LOG, LANDING_FILES, WEB_PAGES, read_table

# The publisher's site, its dataset index page, and the start month of discovery.
SITE = "https://opendata.example.org/"
INDEX_URL = "https://opendata.example.org/dataset/rx-cost-monthly"
RESOURCE_PREFIX = INDEX_URL + "/resource"
START_MONTH = "202101"
# When the catching-up run starts; it knows what was logged and landed before.
CATCH_UP_START = datetime(2024, 1, 1, tzinfo=UTC)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WEB_PAGES)


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return web.extract_links(_pages(spark, root), SITE)


def _index_links(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return web.extract_links(pages.where(F.col("url") == INDEX_URL), SITE)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.dataset_catalog(_index_links(spark, root), START_MONTH)


def dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _catalog(spark, root)


def unparsed_titles(spark: SparkSession, root: str) -> DataFrame:
    return catalog.unparsed_titles(_index_links(spark, root))


def resolve_downloads(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return catalog.resolve_downloads(_catalog(spark, root), pages, web.extract_links(pages, SITE),
                                     RESOURCE_PREFIX)


def completed_months(spark: SparkSession, root: str) -> DataFrame:
    return catalog.completed_months(read_table(spark, root, DOWNLOAD_LOG))


def pending_downloads(spark: SparkSession, root: str) -> DataFrame:
    return catalog.pending_downloads(_catalog(spark, root), read_table(spark, root, DOWNLOAD_LOG),
                                     read_table(spark, root, LANDING_FILES))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.ingest_summary(_catalog(spark, root), read_table(spark, root, DOWNLOAD_LOG),
                                  read_table(spark, root, LANDING_FILES))


def catch_up(spark: SparkSession, root: str, log_path: str, started: datetime = CATCH_UP_START) -> DataFrame:
    """Attempt every download pending at ``started`` and add the attempts to the log at ``log_path``.

    The landing files stand in for the publisher: it serves each file that has landed at any time.  The run is
    named by its start, so calling this again after a stop completes the log without repeating an attempt.
    """
    clock = F.to_timestamp_ntz(F.lit(started.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")))
    files = read_table(spark, root, LANDING_FILES)
    landed = files.where(F.col("arrived_at") < F.timestamp_seconds(F.lit(int(started.timestamp()))))
    done = catalog.done_months(read_table(spark, root, DOWNLOAD_LOG).where(F.col("downloaded_at") < clock), landed)
    served = files.groupBy(F.element_at(F.split("path", "/"), -1).alias("filename")).agg(
        F.sum("size_bytes").alias("file_size_bytes"))
    results = downloads.due_attempts(resolve_downloads(spark, root), done, served).withColumn("downloaded_at", clock)
    return manifest.append_once(results, log_path, started.isoformat())


def catch_up_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Resume the ingest after a break, on a copy of the download log; returns the attempts as logged."""
    log_path = new_run_dir(spark, "catch_up_downloads") + "/download_log"
    manifest.start_log(read_table(spark, root, DOWNLOAD_LOG), log_path)
    return catch_up(spark, root, log_path).select(
        "pos", "year_month", "filename", "source_url", "file_size_bytes", "status", "error_message")


COMPLETED_MONTHS_SQL = """
SELECT year_month, MAX(downloaded_at) AS last_success_at FROM download_log WHERE status = 'success' GROUP BY year_month
"""
