"""Catching up on downloads: which catalog entries a run attempts, and what each attempt gives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def due_attempts(resolved: DataFrame, done: DataFrame, served: DataFrame) -> DataFrame:
    """The attempts of one run over ``resolved`` entries, with their results.

    ``done`` holds the months finished before the run, ``served`` the files that the publisher offers
    (``filename``, ``file_size_bytes``).  Entries are taken by month and position.  One success finishes a
    month, so its later entries are skipped; entries of a month that is not served all fail.
    """
    due = resolved.join(done, "year_month", "left_anti").join(served.withColumn("_served", F.lit(True)), "filename", "left")
    turn = F.row_number().over(Window.partitionBy("year_month").orderBy("pos"))
    return due.withColumn("_turn", turn).where(F.col("_served").isNull() | (F.col("_turn") == 1)).select(
        "pos", "year_month", F.col("download_url").alias("source_url"), "file_size_bytes",
        F.when(F.col("_served").isNull(), F.concat(F.lit("not found: "), F.col("filename"))).alias("error_message"))
