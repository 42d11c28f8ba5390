"""The download log: an append-only table with one row per download attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from rxstat.session import checkpointed

MANIFEST_SCHEMA = StructType([
    StructField("downloaded_at", TimestampNTZType(), False),
    StructField("year_month", StringType(), False),
    StructField("filename", StringType(), False),
    StructField("source_url", StringType(), False),
    StructField("file_size_bytes", LongType(), True),
    StructField("status", StringType(), False),
    StructField("error_message", StringType(), True),
])
RUN_LOG_SCHEMA = StructType([*MANIFEST_SCHEMA, StructField("run", StringType()), StructField("pos", IntegerType())])


def attempts(results: DataFrame, *keep: str) -> DataFrame:
    """Log rows from attempt results ``year_month, source_url, file_size_bytes, error_message``.

    An attempt succeeded when it has no error; a failed attempt logs no size.
    ``downloaded_at`` is taken from the results when present, else the
    session's local time, so callers can inject a clock.  Columns named in
    ``keep`` stay.
    """
    failed = F.col("error_message").isNotNull()
    when_col = F.col("downloaded_at") if "downloaded_at" in results.columns else F.localtimestamp()
    return results.select(
        when_col.cast("timestamp_ntz").alias("downloaded_at"), "year_month",
        F.concat(F.lit("PCA_"), F.col("year_month"), F.lit(".csv")).alias("filename"), "source_url",
        F.when(failed, F.lit(None).cast("bigint")).otherwise(F.col("file_size_bytes").cast("bigint"))
         .alias("file_size_bytes"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("success")).alias("status"),
        F.col("error_message").cast("string").alias("error_message"), *keep)


def append_attempts(results: DataFrame, log_path: str) -> None:
    """Append the attempts' log rows to the download log at ``log_path``."""
    attempts(results).write.mode("append").parquet(log_path)


def append_once(results: DataFrame, log_path: str, run: str) -> DataFrame:
    """Append the attempts of ``run`` that the log lacks, and return all attempts of the run as logged.

    ``results`` also holds ``pos``, which tells the attempts of a run apart.  Nothing logged is rewritten: a run
    that stopped anywhere, even between two files of one write, adds only what is missing when it is retried.
    The log at ``log_path`` has the columns ``run`` and ``pos`` besides those of each attempt, null in older rows.
    """
    spark = results.sparkSession

    def logged() -> DataFrame:
        return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path).where(F.col("run") == run)

    missing = results.join(logged().select("pos"), "pos", "left_anti")
    rows = attempts(missing, "pos").withColumn("run", F.lit(run))
    checkpointed(rows).select(*RUN_LOG_SCHEMA.names).write.mode("append").parquet(log_path)
    return logged()


def start_log(log: DataFrame, log_path: str) -> None:
    """Write an existing download log as one that :func:`append_once` can add to."""
    new = [F.lit(None).cast(f.dataType).alias(f.name) for f in RUN_LOG_SCHEMA if f.name not in log.columns]
    log.select("*", *new).select(*RUN_LOG_SCHEMA.names).write.mode("errorifexists").parquet(log_path)
