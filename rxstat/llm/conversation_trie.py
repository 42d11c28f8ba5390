"""The prefix tree of a set of conversations: what they have in common from the first turn on.

Conversations that begin alike can share work, such as cached model states.  A node stands for one
distinct beginning and tells how many conversations have it and how many words sharing it would save.

Equal conversations are counted first, and the distinct ones are sorted into range shards, so common
beginnings lie side by side.  Each task builds the tree of its shard as a ternary search tree over the
shard's own dictionary of turns; inserting medians first keeps it balanced.  One pass from the leaves up
then sums members, leaves and savings.  Only nodes on a shard's first and last path can also occur in
other shards.  Their sums leave out one another, and are put together once they are merged.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxstat.llm.storage import saved

TURNS_PER_SHARD = 100_000
#: Hexadecimal digits of a turn's or a node's name.
DIGITS = 32
ROOT = ""
NODES = ("node string, parent string, depth long, conv_id long, parent_conv_id long, n_convs long, words long, "
         "n_children long, n_leaves long, saved_tokens long, above array<string>")


def node_name(parent: str, turn: str) -> str:
    """The name of the node that ``turn`` leads to; ``named`` works it out in the same way."""
    return hashlib.sha256((parent + turn).encode()).hexdigest()[:DIGITS]


def named(conversations: DataFrame) -> DataFrame:
    """conv_id, the names of all turns in one string (``path``), their words, and the last node."""
    def turn(t):
        role, text = (F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
        spelled = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
        words = F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")
        return F.struct(F.left(F.sha2(spelled, 256), F.lit(DIGITS)).alias("name"), words.alias("words"))

    turns = F.transform(F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")), turn)
    rows = conversations.where("conv_id is not null").select("conv_id", turns.alias("turns"))
    last = F.aggregate("turns.name", F.lit(ROOT), lambda node, name: F.left(F.sha2(F.concat(node, name), 256), F.lit(DIGITS)))
    return rows.select("conv_id", F.array_join("turns.name", "").alias("path"), F.col("turns.words").alias("words"),
                       last.alias("node"))


class TurnTree:
    """A ternary search tree of turn sequences, with one row of sums per node."""

    def __init__(self) -> None:
        # Node 0 is the root, which has no turn; the columns hold one entry per node.
        self.turn, self.up, self.less, self.more, self.next = [-1], [0], [0], [0], [0]
        self.members, self.least = [0], [None]

    def insert(self, turns: list[int], members: int, least: int) -> list[int]:
        """Add ``members`` conversations with these turns; returns the nodes on the way."""
        at, path = 0, [0]
        for turn in turns:
            parent, side, child = at, self.next, self.next[at]
            while child and self.turn[child] != turn:
                at, side = child, self.less if turn < self.turn[child] else self.more
                child = side[at]
            if not child:
                child = side[at] = len(self.turn)
                for column, value in ((self.turn, turn), (self.up, parent), (self.less, 0), (self.more, 0),
                                      (self.next, 0), (self.members, 0), (self.least, None)):
                    column.append(value)
            at = child
            path.append(at)
        for node in path:
            self.members[node] += members
            self.least[node] = least if self.least[node] is None else min(self.least[node], least)
        return path

    def walk(self) -> Iterator[int]:
        """All nodes, parents before their children."""
        waiting = [0]
        while waiting:
            node = waiting.pop()
            yield node
            waiting += [n for n in (self.less[node], self.more[node], self.next[node]) if n]


def medians_first(size: int) -> Iterator[int]:
    """The positions of a sorted list in an order that keeps a search tree balanced."""
    waiting = [(0, size)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("path", "words", "n", "conv_id")))]
    if not rows:
        return
    rows.sort()
    split = [[path[i:i + DIGITS] for i in range(0, len(path), DIGITS)] for path, *_ in rows]
    names = sorted({name for turns in split for name in turns})
    number = {name: i for i, name in enumerate(names)}
    tree, words, edge = TurnTree(), [0] * len(names), {0}
    for at in medians_first(len(rows)):
        turns = [number[name] for name in split[at]]
        for turn, count in zip(turns, rows[at][1]):
            words[turn] = count
        path = tree.insert(turns, *rows[at][2:])
        if at in (0, len(rows) - 1):
            edge.update(path)

    order, size = list(tree.walk()), len(tree.turn)
    name, depth = [ROOT] * size, [0] * size
    children, leaves, savings = [0] * size, [0] * size, [0] * size
    for node in order[1:]:
        name[node] = node_name(name[tree.up[node]], names[tree.turn[node]])
        depth[node] = depth[tree.up[node]] + 1
    for node in reversed(order):
        if node not in edge:
            up = tree.up[node]
            leaves[node] += not children[node]
            savings[node] += (tree.members[node] - 1) * words[tree.turn[node]]
            children[up] += 1
            leaves[up] += leaves[node]
            savings[up] += savings[node]

    def above(node: int) -> list[str] | None:
        if node not in edge:
            return None
        found = []
        while node:
            node = tree.up[node]
            found.append(name[node])
        return found

    for start in range(0, size, 50_000):
        part = range(start, min(size, start + 50_000))
        columns = {
            "node": [name[i] for i in part], "parent": [name[tree.up[i]] if i else None for i in part],
            "depth": [depth[i] for i in part], "conv_id": [tree.least[i] for i in part],
            "parent_conv_id": [None if tree.up[i] in edge else tree.least[tree.up[i]] for i in part],
            "n_convs": [tree.members[i] for i in part], "words": [words[tree.turn[i]] if i else 0 for i in part],
            "n_children": [children[i] for i in part], "n_leaves": [leaves[i] for i in part],
            "saved_tokens": [savings[i] for i in part], "above": [above(i) for i in part]}
        types = {"node": pa.string(), "parent": pa.string(), "above": pa.list_(pa.string())}
        yield pa.RecordBatch.from_arrays([pa.array(v, types.get(c, pa.int64())) for c, v in columns.items()], list(columns))


def _merged(edges: DataFrame) -> DataFrame:
    """Nodes that several shards may hold, with the sums of their whole subtrees."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.any_value(c).alias(c) for c in ("parent", "depth", "words", "above")]
    nodes = saved(edges.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums, *same), "edge-nodes")
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    nodes = nodes.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = nodes.select(F.explode(F.concat(F.array("node"), "above")).alias("node"),
                       (F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"),
                       (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    whole = own.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return saved(nodes.drop("n_leaves", "saved_tokens", "more", "above").join(whole, "node"), "edge-nodes")


def build_trie(conversations: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """The nodes of the prefix tree of ``conversations``: conv_id and turns, an array of role and text.

    Returns per node: its name and its parent's, depth, conv_id (its smallest member), parent_conv_id,
    n_convs, n_children, n_leaves (nodes without children in its subtree, itself included) and
    saved_tokens (over its subtree, the words of each node's last turn times its members but one).
    A missing role or text is an empty one, and a conversation without turns is a member of the root
    alone.  Rows without conv_id are left out, and rows that share one count separately.
    """
    rows = saved(named(conversations).groupBy("path").agg(
        F.any_value("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id")), "paths")
    turns = rows.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = rows.repartitionByRange(max(1, math.ceil(turns / turns_per_shard)), "path")
    nodes = saved(shards.mapInArrow(_grow, NODES), "shard-nodes")
    edges = _merged(nodes.where("above is not null"))
    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = nodes.where("above is null").select(*columns, "parent_conv_id").union(
        edges.select(*columns, F.lit(None).cast("long")))
    parents = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("edge_conv_id"))
    return whole.join(parents, "parent", "left").select(
        "node", "parent", "depth", "conv_id", F.coalesce("parent_conv_id", "edge_conv_id").alias("parent_conv_id"),
        *columns[4:])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": [current], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        nodes, ids = batch["node"], batch["conv_id"].to_pylist()
        runs = pc.run_end_encode(nodes)
        start = 0
        for node, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            text = ",".join(map(str, ids[start:end]))
            if node == current:
                digest.update(f",{text}".encode())
            else:
                if digest:
                    yield done()
                current, digest = node, hashlib.sha256(text.encode())
            start = end
    if digest:
        yield done()


def end_digests(conversations: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids in ascending order, comma-joined.

    Two trees with equal digests have the same conversations at the same nodes.  The ids are read in
    order and never held together, however many conversations are equal.
    """
    ends = named(conversations).select("node", "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        _digest, "node string, ends_sha256 string")
