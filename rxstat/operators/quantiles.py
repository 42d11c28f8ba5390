"""Exact quantiles without gathering a group into one task.

Values are reduced to distinct (value, count) pairs, range-partitioned by
value, and given running counts within each range chunk.  Chunk totals (one
row per chunk) give each chunk's offset, so every distinct value knows its
global rank interval.  The order statistics needed for linear interpolation
at position ``p * (n - 1)`` are then looked up with a join against a tiny
table of target ranks (a few rows per group).  No task ever holds more than
one range chunk of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxstat.session import checkpointed


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    chunks: int | None = None) -> DataFrame:
    """One row per key group: ``q<i>`` = exact quantile ``probs[i]`` of ``value`` (NULLs ignored)."""
    spark = df.sparkSession
    chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    # Both uses below must see the same chunks, so they are written once.
    ranged = checkpointed(counts.repartitionByRange(chunks, *keys, "_v")
                          .withColumn("_chunk", F.spark_partition_id()))
    local = ranged.withColumn("_run", F.sum("_c").over(
        Window.partitionBy("_chunk", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)))
    per_chunk = ranged.groupBy("_chunk", *keys).agg(F.sum("_c").alias("_tot"), F.min("_v").alias("_first"))
    offsets = per_chunk.withColumn("_off", F.sum("_tot").over(
        Window.partitionBy(*keys).orderBy("_first").rowsBetween(Window.unboundedPreceding, -1))) \
        .select("_chunk", *keys, F.coalesce("_off", F.lit(0)).alias("_off"))
    totals = per_chunk.groupBy(*keys).agg(F.sum("_tot").alias("_n"))
    spans = local.join(offsets, ["_chunk", *keys]).select(
        *keys, "_v", (F.col("_off") + F.col("_run") - F.col("_c") + 1).alias("_lo"),
        (F.col("_off") + F.col("_run")).alias("_hi"))
    targets = totals.select(*keys, "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p")) \
        .withColumn("_pos", F.col("_p") * (F.col("_n") - 1)) \
        .select(*keys, "_i", "_pos", F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))).alias("_r0")) \
        .withColumn("_rank", F.col("_r0") + 1)
    hit = spans.join(F.broadcast(targets), [*keys], "inner") \
        .where((F.col("_rank") >= F.col("_lo")) & (F.col("_rank") <= F.col("_hi")))
    picked = hit.groupBy(*keys, "_i", "_pos").agg(
        F.min_by("_v", "_rank").alias("_below"), F.max_by("_v", "_rank").alias("_above"))
    interpolated = picked.select(
        *keys, "_i", (F.col("_below") + (F.col("_pos") - F.floor("_pos")) * (F.col("_above") - F.col("_below")))
        .alias("_q"))
    return interpolated.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}") for i in range(len(probs))])
