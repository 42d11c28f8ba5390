"""Reading the tables of one data root.

A root is a folder holding one Parquet table per name, such as
``pca_rows.parquet`` or ``landing_files.parquet``.  Reads are lazy; column
pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_ROWS = "pca_rows"
LANDING_FILES = "landing_files"
FORMULARY = "formulary"
DOWNLOAD_LOG = "download_log"
WEB_PAGES = "web_pages"
DIM_DATE = "dim_date"
DIM_REGION = "dim_region"
DIM_DRUG = "dim_drug"
FACT = "fact_prescription"
FORECAST_STORE = "forecast_store"

STAR_TABLES = [DIM_DATE, DIM_REGION, DIM_DRUG, FACT]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``root``."""
    return spark.read.parquet(table_path(root, name))
