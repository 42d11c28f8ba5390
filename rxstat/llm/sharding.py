"""Shards of near-equal bytes by fixed virtual slots.

Records hash into a fixed, large number of slots.  The bytes of each slot are summed, and a small
versioned table maps slots to shards.  Rebalancing edits that table: whole slots move, records
never change their slot.  The table has one row per slot whatever the size of the corpus, so it is
safe to handle on the driver and to broadcast.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 8192
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long, rows long"


def record_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus one for the record itself; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def virtual_slot(key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> Column:
    """The fixed slot of a record, by its key; records without a key are spread by their text."""
    known = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(text))
    return F.pmod(known, F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of each slot, from records with columns ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def assign_slots(spark: SparkSession, sizes: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of the map: the largest slots first, each to the shard with the fewest bytes."""
    filled = {r.virtual_slot: (r.bytes, r.rows) for r in sizes.collect()}
    load = [(0, s) for s in range(shards)]
    rows = []
    for slot in sorted(range(slots), key=lambda s: (-filled.get(s, (0, 0))[0], s)):
        size, count = filled.get(slot, (0, 0))
        total, shard = heapq.heappop(load)
        heapq.heappush(load, (total + size, shard))
        rows.append((1, slot, shard, size, count))
    return spark.createDataFrame(rows, MAP_SCHEMA)


def rebalance(spark: SparkSession, slot_map: DataFrame, sizes: DataFrame, shards: int,
              tolerance: float = 0.01) -> DataFrame:
    """The next version of the map for new slot sizes or a new number of shards.

    Slots leave removed shards and shards above the mean by more than ``tolerance``; all other
    slots stay where they are, so that few records move.
    """
    filled = {r.virtual_slot: (r.bytes, r.rows) for r in sizes.collect()}
    current = slot_map.collect()
    version = max(r.version for r in current) + 1
    size = {r.virtual_slot: filled.get(r.virtual_slot, (0, 0))[0] for r in current}
    place = {r.virtual_slot: r.shard for r in current}
    limit = sum(size.values()) / shards * (1 + tolerance)
    load = dict.fromkeys(range(shards), 0)
    loose = []
    for slot in sorted(place, key=lambda s: (-size[s], s)):
        shard = place[slot]
        if shard < shards and load[shard] + size[slot] <= limit:
            load[shard] += size[slot]
        else:
            loose.append(slot)
    heap = [(total, shard) for shard, total in load.items()]
    heapq.heapify(heap)
    for slot in loose:
        total, shard = heapq.heappop(heap)
        heapq.heappush(heap, (total + size[slot], shard))
        place[slot] = shard
    return spark.createDataFrame(
        [(version, s, place[s], *filled.get(s, (0, 0))) for s in sorted(place)], MAP_SCHEMA)


def store_map(slot_map: DataFrame, path: str) -> None:
    """Add one version to the stored map; earlier versions stay readable."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One stored version of the map, the latest unless named."""
    stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version)


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` to records that have ``virtual_slot``."""
    return records.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")


def number_within_shards(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless position from 0 within its shard.

    Records are numbered within their virtual slot; the slots before it in the same shard give the
    offset, so no task ever sorts a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.select("virtual_slot", "shard",
                              F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return (records.withColumn("position", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), "virtual_slot")
            .withColumn("slot", (F.col("offset") + F.col("position")).cast("long"))
            .drop("offset", "position"))
