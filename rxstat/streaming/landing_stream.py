"""Stage landing files as they arrive, with Structured Streaming.

The source is a drop folder of landed files in Parquet, one row per data
line: ``path, line_no``, the five required fields as text, and the file's
``header``, ``size_bytes`` and ``arrived_at``.  The file source reads whole
files in modification-time order and its checkpoint records which files
were taken, so a restart never takes a file twice.

Running staging keeps exact per-batch partial sums in a table partitioned
by batch id.  A replayed batch overwrites its own partition, so results are
exactly-once even when a batch is re-run after a failure.  A landing file may
arrive in parts; its lines that an earlier batch held are a repeated delivery
and are passed over.  After each batch
the months it touched are re-summed from the partials and written with
dynamic partition overwrite: late files and rows of earlier months update
their months' sums instead of being frozen.

The daily ingest keeps the first staged value of each key: each UTC arrival
day is a run of its own, which stages the files of that day and appends only
keys no earlier run stored.  A batch may hold many days; they are staged side
by side, and of each key the first day's values are kept.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from rxstat.functions.joins import broadcast_if_small
from rxstat.functions.text import REQUIRED_FIELDS
from rxstat.operators import staging
from rxstat.session import checkpointed
from rxstat.sources.landing import REQUIRED_HEADER, dedupe_lines, is_readable

log = logging.getLogger(__name__)

LANDED_SCHEMA = StructType(
    [StructField("path", StringType(), False), StructField("line_no", LongType(), False)]
    + [StructField(c, StringType(), True) for c in REQUIRED_FIELDS]
    + [StructField("header", ArrayType(StringType()), True), StructField("size_bytes", LongType(), True),
       StructField("arrived_at", TimestampType(), True)])

GRAIN = ["year_month", "region_name", "bnf_chemical_substance"]


def landed_stream(spark: SparkSession, drop_dir: str, files_per_trigger: int | None = None,
                  bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of the drop folder, oldest files first.

    A batch has a fixed cost, so a long backlog of small files is better cut by volume than by file count.
    """
    # Files may land with dates long past; by default the stream passes over those a week old.
    reader = (spark.readStream.schema(LANDED_SCHEMA).option("latestFirst", "false")
              .option("maxFileAge", "36500d"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    elif bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_trigger))
    return reader.parquet(drop_dir)


def header_matched(batch: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Rows of readable files with each required field taken by the file's header name.

    Each different header is looked at once.  A look at every row's header makes the rows' code so long
    that the JVM does not compile it.  ``files`` may list the header and size of the batch's files, which
    spares a search through all rows.
    """
    files = batch if files is None else files
    headers = checkpointed(files.where(is_readable(files)).select("header").distinct().select(
        "header", *[F.array_contains("header", h).alias(f"_has_{c}") for c, h in zip(REQUIRED_FIELDS, REQUIRED_HEADER)]))
    fields = [F.when(F.col(f"_has_{c}"), F.col(c)).alias(c) for c in REQUIRED_FIELDS]
    return batch.where("size_bytes > 0").join(broadcast_if_small(headers), "header").select("path", "line_no", *fields)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class RunningStaging:
    """``foreachBatch`` sink keeping staged rows and national monthly totals current."""

    def __init__(self, spark: SparkSession, formulary: DataFrame, state_dir: str) -> None:
        self.spark = spark
        self.formulary = checkpointed(formulary.select("bnf_chemical_substance").distinct())
        self.listed = staging.allow_list(self.formulary)
        self.taken = f"{state_dir}/taken_files"
        self.partials = f"{state_dir}/partials"
        self.staged = f"{state_dir}/staged"
        self.totals = f"{state_dir}/monthly_totals"

    def _first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Lines of landing files that no earlier batch held; notes the batch's lines.

        Lines of earlier batches are only compared for files that come again.  They are merged, never
        broadcast: a long history is small on disk, but not in memory.
        """
        lines = batch.select("path", "line_no").withColumn("batch_id", F.lit(batch_id))
        (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.taken))
        earlier = self.spark.read.schema(lines.schema).parquet(self.taken).where(F.col("batch_id") < batch_id)
        again = checkpointed(earlier.select("path").distinct().join(batch.select("path").distinct(), "path", "left_semi"))
        if again.isEmpty():
            return batch
        held = earlier.join(again, "path", "left_semi").select("path", "line_no")
        # State folders of earlier versions list whole files, without line numbers.
        whole = held.where("line_no is null").select("path")
        return batch.join(whole.hint("merge"), "path", "left_anti").join(
            held.hint("merge"), ["path", "line_no"], "left_anti")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = dedupe_lines(header_matched(self._first_deliveries(batch, batch_id)))
        kept = staging.keep_listed(staging.clean_rows(rows), self.formulary, self.listed)
        sums = checkpointed(staging.sum_to_grain(kept).withColumn("batch_id", F.lit(batch_id)))
        (sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.partials))
        touched = sums.select("year_month").distinct()
        # Batches that keep no row leave no file to take the schema from.
        partials = self.spark.read.schema(sums.schema).parquet(self.partials).join(touched, "year_month", "left_semi")
        regrouped = (partials.groupBy(*GRAIN)
                     .agg(F.sum("items_sum").alias("items_sum"), F.sum("nic_sum").alias("nic_sum")))
        staged = checkpointed(staging.conform(regrouped))
        if staged.isEmpty():
            return
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year_month").parquet(self.staged))
        totals = staged.groupBy("year_month").agg(F.sum("items").alias("total_items"),
                                                  F.sum("nic").alias("total_cost"))
        (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year_month").parquet(self.totals))
        log.info("staging batch %s: %s months updated", batch_id, staged.select("year_month").distinct().count())


def run_running_staging(spark: SparkSession, drop_dir: str, formulary: DataFrame, state_dir: str,
                        files_per_trigger: int | None = 8, bytes_per_trigger: int | None = None) -> None:
    """Process every file available in the drop folder, then stop (``availableNow``)."""
    sink = RunningStaging(spark, formulary, state_dir)
    query = (landed_stream(spark, drop_dir, files_per_trigger, bytes_per_trigger).writeStream
             .foreachBatch(sink)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_running_staged(spark: SparkSession, state_dir: str) -> DataFrame:
    """The staged table kept by running staging."""
    return spark.read.parquet(f"{state_dir}/staged").select(*staging.STAGED_COLUMNS)


def read_running_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """National monthly totals kept by running staging."""
    return spark.read.parquet(f"{state_dir}/monthly_totals").select(
        "year_month", F.col("total_items").cast("bigint"), F.col("total_cost").cast("decimal(28,2)"))


class DailyIngest:
    """``foreachBatch`` sink of the ingest runs: stage each day's files, append only new keys."""

    def __init__(self, spark: SparkSession, formulary: DataFrame, state_dir: str) -> None:
        self.spark = spark
        self.formulary = checkpointed(formulary.select("bnf_chemical_substance").distinct())
        self.listed = staging.allow_list(self.formulary)
        self.table = f"{state_dir}/staged"
        self.runs = f"{state_dir}/runs"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_timestamp("arrived_at") / 86400).alias("day")
        rows = dedupe_lines(header_matched(batch.withColumn("path", F.struct(day, "path"))))
        kept = staging.keep_listed(staging.clean_rows(rows), self.formulary, self.listed)
        by_day = staging.conform(staging.sum_to_grain(kept.withColumn("day", F.col("path.day")), "day"), "day")
        staged = by_day.groupBy(*GRAIN).agg(F.min(F.struct("day", "year", "items", "nic")).alias("first")).select(
            "first.day", "first.year", *GRAIN, "first.items", "first.nic")
        if _exists(self.spark, self.table):
            # A run that kept no row leaves a table without files to take the schema from.
            schema = staged.drop("day").withColumn("batch_id", F.lit(0).cast("long")).schema
            earlier = self.spark.read.schema(schema).parquet(self.table).where(F.col("batch_id") < batch_id)
            staged = staged.join(earlier.select(*GRAIN), GRAIN, "left_anti").select(*staged.columns)
        fresh = checkpointed(staged.withColumn("batch_id", F.lit(batch_id)))
        (fresh.drop("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.table))
        taken = batch.select(day, "path").distinct().groupBy("day").agg(F.count("*").alias("files_taken"))
        report = taken.join(fresh.groupBy("day").agg(F.count("*").alias("keys_inserted")), "day", "left").select(
            F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.lit(batch_id).cast("long").alias("batch_id"),
            "files_taken", F.coalesce("keys_inserted", F.lit(0).cast("long")).alias("keys_inserted"))
        (report.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.runs))
        log.info("ingest batch %s: %s keys inserted", batch_id, fresh.count())


def run_daily_ingest(spark: SparkSession, drop_dir: str, formulary: DataFrame, state_dir: str,
                     files_per_trigger: int | None = None) -> None:
    """Take in every file landed since the last run (one run per arrival day), then stop."""
    sink = DailyIngest(spark, formulary, state_dir)
    query = (landed_stream(spark, drop_dir, files_per_trigger).writeStream
             .foreachBatch(sink)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, state_dir: str) -> DataFrame:
    """Keys stored by the daily ingest with the values of the first run that produced them."""
    return spark.read.parquet(f"{state_dir}/staged").select(*staging.STAGED_COLUMNS)


def read_ingest_runs(spark: SparkSession, state_dir: str) -> DataFrame:
    """Files taken and keys inserted per run: one row per batch and arrival day."""
    return spark.read.parquet(f"{state_dir}/runs")
