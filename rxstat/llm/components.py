"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxstat.llm.storage import saved

#: Links that one task shortens at a time; they take some tens of megabytes.
BLOCK_LINKS = 1 << 20


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among it and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.union(least.select("a", "least")).where("a <> b").distinct()


def shortened(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link every node of these links to the smallest one that they connect it with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[one], least[two])
        new = least.copy()
        # The roots of both ends move as well, so whole trees join at once.
        for at in (one, two, least[one], least[two]):
            np.minimum.at(new, at, low)
        new = new[new]
        if np.array_equal(new, least):
            moved = least != np.arange(len(nodes))
            return nodes[moved], nodes[least[moved]]
        least = new


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0

    def done() -> pa.RecordBatch:
        a, b = (np.concatenate([x[c].to_numpy() for x in held]) for c in ("a", "b"))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in shortened(a, b)], ["a", "b"])

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_LINKS:
            yield done()
            held, rows = [], 0
    if held:
        yield done()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, from pairs ``a``, ``b`` of long ids.

    Returns ``node`` and ``component`` for all nodes except the smallest ones of their component.
    The minima are pre-aggregated, so a node with very many links does not gather them in one task.
    Each round's links are written to the shared folder: Spark then knows their size and broadcasts
    the minima while they are few.  Between rounds every task follows the chains within its own block
    of links, which saves rounds.
    """
    stars = saved(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    blocks = math.ceil(stars.count() / BLOCK_LINKS)
    if not blocks:
        return stars.toDF("node", "component")
    stars, seen = saved(stars.coalesce(blocks).mapInArrow(_shorten, "a long, b long"), "stars"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.toDF("node", "component")
        seen = state
        stars = _small_star(_large_star(stars)).coalesce(math.ceil(state[0] / BLOCK_LINKS))
        stars = saved(stars.mapInArrow(_shorten, "a long, b long"), "stars")
