"""Dataset catalog and download tracking, as joins over pages, links, log and landed files.

The publisher's index page lists one resource link per monthly file; each
resource page carries the file's download link.  The download log records
attempts; the landing area shows which files actually arrived.  A month is
done only when it logged a success *and* its file landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstat.sources.landing import file_month

# Three-letter month abbreviations recognised in resource titles, in calendar order.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
TITLE_PATTERN = r"(?U)(\w{3})\s+(\d{4})"


def title_month(title: Column) -> Column:
    """``YYYYMM`` from the first ``<3 word chars> <4 digits>`` match of a title, else NULL."""
    abbr = F.regexp_extract(title, TITLE_PATTERN, 1)
    year = F.regexp_extract(title, TITLE_PATTERN, 2)
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, 1)
                            for x in (F.lit(m), F.lit(f"{i:02d}"))])
    number = F.try_element_at(months, abbr)
    return F.when(number.isNotNull() & (year != ""), F.concat(year, number))


def candidate_links(index_links: DataFrame) -> DataFrame:
    """Links of the index page that look like monthly dataset resources."""
    return (index_links
            .where(F.col("href").contains("/resource/") & F.col("text").contains("PCA")
                   & F.col("text").contains("202"))
            .select("pos", F.col("text").alias("title"), "url",
                    F.substring_index(F.col("href"), "/", -1).alias("resource_id"),
                    title_month(F.col("text")).alias("year_month")))


def dataset_catalog(index_links: DataFrame, start: str = "202101") -> DataFrame:
    """Dated resources from ``start`` on; a month linked twice gives two rows."""
    return (candidate_links(index_links)
            .where(F.col("year_month").isNotNull() & (F.col("year_month") >= start))
            .select("pos", "title", "url", "resource_id", "year_month"))


def unparsed_titles(index_links: DataFrame) -> DataFrame:
    """Candidate resources whose title yields no month (rejects of discovery)."""
    return candidate_links(index_links).where(F.col("year_month").isNull()).select("pos", "title", "url")


def resolve_downloads(catalog: DataFrame, pages: DataFrame, links: DataFrame,
                      fallback_prefix: str) -> DataFrame:
    """Download address per catalog entry: the first file-like link of its resource page.

    A link qualifies when its href ends with ``.csv`` or contains ``download``
    in any case; without one, ``{fallback_prefix}/{resource_id}/download``.
    """
    file_like = F.col("href").endswith(".csv") | F.lower(F.col("href")).contains("download")
    first = (links.where(file_like).join(pages.select("page_id", F.col("url").alias("page_url")), "page_id")
             .groupBy("page_url")
             .agg(F.min_by("url", F.struct("page_id", "pos")).alias("found")))
    joined = catalog.join(first, catalog["url"] == first["page_url"], "left")
    fallback = F.concat(F.lit(fallback_prefix.rstrip("/") + "/"), F.col("resource_id"), F.lit("/download"))
    return joined.select(
        "pos", "year_month", F.coalesce(F.col("found"), fallback).alias("download_url"),
        F.col("found").isNull().alias("used_fallback"),
        F.concat(F.lit("PCA_"), F.col("year_month"), F.lit(".csv")).alias("filename"))


def completed_months(log: DataFrame) -> DataFrame:
    """Months with at least one successful download, with the latest success time."""
    return (log.where(F.col("status") == "success").groupBy("year_month")
            .agg(F.max("downloaded_at").alias("last_success_at")))


def landed_months(landing_files: DataFrame) -> DataFrame:
    """Months whose file ``PCA_YYYYMM.csv`` is in the landing area (any size)."""
    base = F.element_at(F.split(F.col("path"), "/"), -1)
    return (landing_files.where(base.rlike(r"^PCA_.*\.csv$"))
            .select(file_month(F.col("path")).alias("year_month")).distinct())


def done_months(log: DataFrame, landing_files: DataFrame) -> DataFrame:
    return completed_months(log).select("year_month").join(landed_months(landing_files), "year_month",
                                                             "left_semi")


def pending_downloads(catalog: DataFrame, log: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Catalog entries still to fetch: never tried, only failed, or logged but not landed."""
    return (catalog.join(done_months(log, landing_files), "year_month", "left_anti")
            .select("pos", "title", "year_month", "url"))


def ingest_summary(catalog: DataFrame, log: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Entries found, saved (including those already present) and failed."""
    done = done_months(log, landing_files).withColumn("_done", F.lit(True))
    flagged = catalog.join(done, "year_month", "left")
    return flagged.agg(F.count(F.lit(1)).alias("found"), F.count_if(F.col("_done")).alias("saved")).select(
        F.col("found").cast("bigint"), F.col("saved").cast("bigint"),
        (F.col("found") - F.col("saved")).cast("bigint").alias("failed"))
