"""Running staging that follows corrections: a file delivered again replaces its earlier version.

The source is the drop folder of :mod:`rxstat.streaming.landing_stream`; rows of equal ``path`` and
``arrived_at`` are one delivery, which must lie in one Parquet file.  What is kept of a delivery are its
sums by month, region and substance, not its lines, so a batch reads no earlier lines, however long the
history is.  ``deliveries`` lists all deliveries with the months they touch.  After each batch, the
months of new deliveries, and those of the versions they replace, are summed again from the latest
version of every file.

All tables are partitioned by batch or month.  A batch that runs again after a failure overwrites what
it wrote, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstat.functions.numeric import parse_number
from rxstat.functions.text import title_case
from rxstat.operators import staging
from rxstat.session import checkpointed
from rxstat.streaming.landing_stream import header_matched, landed_stream

SUMS = ("file string, arrived_at timestamp, region_name string, bnf_chemical_substance string, "
        "items_sum decimal(38,8), nic_sum decimal(38,8), year_month string, batch_id long")
DELIVERIES = "file string, arrived_at timestamp, months array<string>, batch_id long"


def _write(rows: DataFrame, path: str, *parts: str) -> None:
    # Rows of a part are brought together first; otherwise every task writes a file of its own to every part.
    rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


class CorrectedStaging:
    """``foreachBatch`` sink that keeps the staged rows equal to those of all latest deliveries."""

    def __init__(self, spark: SparkSession, formulary: DataFrame, state_dir: str) -> None:
        self.spark = spark
        self.formulary = checkpointed(formulary.select("bnf_chemical_substance").distinct())
        self.listed = staging.allow_list(self.formulary)
        self.sums, self.deliveries, self.staged = (f"{state_dir}/{t}" for t in ("sums", "deliveries", "staged"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # One look at all rows tells which deliveries there are; the steps below read this short list.
        delivered = checkpointed(batch.select(F.col("path").alias("file"), "arrived_at", "header", "size_bytes").distinct())
        delivery = F.struct(F.col("path").alias("file"), "arrived_at")
        rows = header_matched(batch.withColumn("path", delivery), delivered)
        kept = staging.keep_listed(staging.clean_rows(rows), self.formulary, self.listed).distinct()
        sums = checkpointed(kept.groupBy("path", *staging.GRAIN).agg(
            F.sum(parse_number("items")).alias("items_sum"), F.sum(parse_number("nic")).alias("nic_sum"))
            .select("path.*", *staging.GRAIN, "items_sum", "nic_sum", F.lit(batch_id).cast("long").alias("batch_id")))
        _write(sums, self.sums, "year_month", "batch_id")

        months = sums.groupBy("file", "arrived_at").agg(F.collect_set("year_month").alias("months"))
        new = delivered.select("file", "arrived_at").distinct().join(months, ["file", "arrived_at"], "left")
        _write(new.select("file", "arrived_at", F.coalesce("months", F.array().cast("array<string>")).alias("months"),
                          F.lit(batch_id).cast("long").alias("batch_id")), self.deliveries, "batch_id")

        known = self.spark.read.schema(DELIVERIES).parquet(self.deliveries).where(F.col("batch_id") <= batch_id)
        replaced = known.join(delivered.select("file").distinct(), "file", "left_semi")
        touched = [r[0] for r in replaced.select(F.explode("months")).distinct().collect()]
        if not touched:
            return
        latest = known.groupBy("file").agg(F.max("arrived_at").alias("arrived_at"))
        current = (self.spark.read.schema(SUMS).parquet(self.sums)
                   .where(F.col("year_month").isin(touched) & (F.col("batch_id") <= batch_id))
                   .join(latest, ["file", "arrived_at"], "left_semi")
                   .groupBy("year_month", title_case("region_name").alias("region_name"), "bnf_chemical_substance")
                   .agg(F.sum("items_sum").alias("items_sum"), F.sum("nic_sum").alias("nic_sum")))
        # A row without a substance keeps the place of a month that a correction has emptied.
        kept_place = self.spark.createDataFrame([(m,) for m in touched], "year_month string").selectExpr(
            "year_month", "cast(null as string) region_name", "cast(null as string) bnf_chemical_substance",
            "cast(null as decimal(38,8)) items_sum", "cast(null as decimal(38,8)) nic_sum")
        _write(staging.conform(current.union(kept_place)), self.staged, "year_month")


def run_corrected_staging(spark: SparkSession, drop_dir: str, formulary: DataFrame, state_dir: str,
                          files_per_trigger: int | None = 8, bytes_per_trigger: int | None = None) -> None:
    """Take in every delivery available in the drop folder, then stop; a later run goes on from there."""
    query = (landed_stream(spark, drop_dir, files_per_trigger, bytes_per_trigger).writeStream
             .foreachBatch(CorrectedStaging(spark, formulary, state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_corrected(spark: SparkSession, state_dir: str) -> DataFrame:
    """The staged rows as of the last delivery."""
    return (spark.read.parquet(f"{state_dir}/staged").where("bnf_chemical_substance is not null")
            .select(*staging.STAGED_COLUMNS))
