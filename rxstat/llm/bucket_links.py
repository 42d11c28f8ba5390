"""Components of similar word sets, from buckets in which every similar pair meets.

Operators that find similar documents differ in how they form candidate buckets.  What follows is
the same and never lists a bucket's pairs:

1. Texts with the same set of shingles form one class, and one row per class takes part.
2. A bucket's members are compared with two members, its hubs: first by a small sketch, then on the
   full sets.  Confirmed links are joined into components.  Members outside their bucket's main
   component meet new hubs from it for as long as that connects many of them.
3. In buckets that still hold several components, the members outside the main component are compared
   with all others: pair by pair in small buckets, in blocks of bounded size in large ones, by sketches
   first, then, where these leave a chance, once on the full sets.  This finds every remaining link.  Buckets
   are never merged where they overlap: by chance most of them do in a large collection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstat.llm.components import connected_components
from rxstat.llm.storage import likely, only, saved
from rxstat.llm.words import mix

#: Members of a bucket up to which its remaining pairs are listed.
SMALL = 32
#: How much of a large bucket one task compares at a time: by number of sketches, and by bytes of full sets.
BLOCK_SKETCHES, BLOCK_BYTES = 4096, 8 << 20
#: Members of a component from which on it may be worth trying another hub.
LARGE = 32
#: Takes the sketches and sizes of some sets; the result tells for the sketch and size of another one
#: which of them it can be similar to.
Probe = Callable[[list[np.ndarray], np.ndarray], Callable[[np.ndarray, int], np.ndarray]]


def similar_enough(shared: np.ndarray | int, one: np.ndarray | int, two: np.ndarray | int, percent: int):
    """Whether sets of sizes ``one`` and ``two`` with ``shared`` common members are ``percent`` similar."""
    return 100 * shared >= percent * (one + two - shared)


def _read(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), kind) for value in column]


def _sieve(probe: Probe) -> Callable:
    def sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (_read(batch[c], np.uint32) for c in ("s1", "s2"))
            sizes = batch["n1"].to_numpy(), batch["n2"].to_numpy()
            keep = [bool(probe([two], sizes[1][i:i + 1])(one, int(sizes[0][i]))[0])
                    for i, (one, two) in enumerate(zip(first, second))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return sieve


def _confirm(percent: int) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(*(_read(batch[c], np.uint64) for c in ("x", "y"))):
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(bool(similar_enough(shared, len(one), len(two), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, probe: Probe) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    def ends(rows: DataFrame, columns: dict[str, str], a: str, b: str) -> tuple[DataFrame, DataFrame]:
        return tuple(rows.select(F.col("node").alias(end), *(F.col(c).alias(n + x) for c, n in columns.items()))
                     for end, x in (("a", a), ("b", b)))

    left, right = ends(sets, {"sketch": "s", "size": "n"}, "1", "2")
    close = saved(pairs.join(left, "a").join(right, "b").select("a", "b", "s1", "s2", "n1", "n2").mapInArrow(
        _sieve(probe), "a long, b long"), "close-pairs")
    # Most pairs are dismissed by now, so few of the large sets have to move.
    wanted = likely(sets.select("node", "shingles"), close.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    left, right = ends(wanted, {"shingles": "x"}, "", "y")
    return close.join(left, "a").join(right.withColumnRenamed("xy", "y"), "b").select("a", "b", "x", "y").mapInArrow(
        _confirm(percent), "a long, b long")


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after adding ``links``; those known so far are taken as links to their smallest node."""
    return connected_components(components.toDF("a", "b").union(links))


def _placed(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Rows of buckets that hold several components: also the row's component, the main one, its size and the bucket's."""
    placed = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    mains = (placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
             .groupBy("bucket").agg(F.count("*").alias("components"), F.max_by("component", "n").alias("main"),
                                    F.max("n").alias("main_size"), F.sum("n").alias("members"))
             .where("components > 1").drop("components"))
    return saved(placed.join(mains, "bucket"), "placed")


def _live(probe: Probe) -> Callable:
    """Clumps of a block's nodes that may be similar across components, going by the sketches.

    A clump is named after its nodes, not after its bucket: nodes that meet in many buckets form the same
    clump in each, and their full sets need to be compared only once.
    """
    def live(group: pa.Table) -> pa.Table:
        stray = group["stray"].to_numpy(zero_copy_only=False)
        node, component, size = (group[c].to_numpy() for c in ("node", "component", "size"))
        sketches = _read(group["payload"], np.uint32)
        members, found = np.flatnonzero(~stray), np.zeros(len(node), bool)
        # A stray is also listed among the members, so a clump is told by its smallest node.
        names, at = np.unique(node, return_inverse=True)
        clump = np.arange(len(names))
        if len(members):
            close_to = probe([sketches[m] for m in members], size[members])
            for s in np.flatnonzero(stray):
                close = members[close_to(sketches[s], int(size[s])) & (component[members] != component[s])]
                if len(close):
                    found[close] = found[s] = True
                    met = np.unique(clump[at[np.append(close, s)]])
                    if len(met) > 1:
                        clump[np.isin(clump, met)] = met[0]
        first = np.unique(node[found], return_index=True)[1]
        node, component, clump = node[found][first], component[found][first], clump[at[found][first]]
        out = np.zeros((2, len(node)), np.int64)
        for c in np.unique(clump):
            own = clump == c
            kinds, counts = np.unique(component[own], return_counts=True)
            out[:, own] = [[mix(node[own].view(np.uint64)).sum().view(np.int64)], [kinds[counts.argmax()]]]
        return pa.table({"bucket": out[0], "node": node, "component": component, "main": out[1]})
    return live


def _lookup(percent: int) -> Callable:
    """Links from the strays of a block to members of other components."""
    def lookup(group: pa.Table) -> pa.Table:
        stray = group["stray"].to_numpy(zero_copy_only=False)
        node, component = group["node"].to_numpy(), group["component"].to_numpy()
        sets = _read(group["payload"], np.uint64)
        sizes = np.array([len(s) for s in sets])
        members = np.flatnonzero(~stray)
        links = []
        if len(members):
            index = np.concatenate([sets[m] for m in members])
            order = np.argsort(index, kind="stable")
            index, owner = index[order], np.repeat(members, sizes[members])[order]
            for s in np.flatnonzero(stray):
                first, end = (np.searchsorted(index, sets[s], side) for side in ("left", "right"))
                runs = end - first
                at = np.repeat(first - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
                shared = np.bincount(owner[at], minlength=len(node))
                close = np.flatnonzero(similar_enough(shared, sizes[s], sizes, percent) & ~stray
                                       & (component != component[s]))
                # One link to each component connects as much as all links do.
                links += [(node[s], node[m]) for m in close[np.unique(component[close], return_index=True)[1]]]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})
    return lookup


def _by_block(placed: DataFrame, look: Callable, schema: str, weight: Column, limit: int) -> DataFrame:
    """Apply ``look`` to blocks of a bucket's strays, each with every block of its members.

    ``placed`` holds bucket, node, component, main, size and what is compared (``payload``); a block's
    rows have a total ``weight`` of about ``limit``.
    """
    away = F.col("component") != F.col("main")
    blocks = placed.groupBy("bucket").agg(
        F.ceil(F.sum(weight) / limit).alias("all_blocks"),
        F.ceil(F.sum(F.when(away, weight).otherwise(0)) / limit).alias("stray_blocks"))
    rows = placed.join(blocks, "bucket")

    def dealt(own: str, others: str, stray: bool) -> DataFrame:
        names = ["stray_block", "block"] if stray else ["block", "stray_block"]
        return rows.where((away if stray else F.lit(True)) & (F.col("stray_blocks") > 0)).select(
            "bucket", "node", "component", "size", "payload", F.lit(stray).alias("stray"),
            F.pmod(F.xxhash64("node"), F.col(own)).alias(names[0]),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(names[1]))

    both = dealt("stray_blocks", "all_blocks", True).unionByName(dealt("all_blocks", "stray_blocks", False))
    pair = ["bucket", "stray_block", "block"]
    # Rows may lie by bucket after the join above; dealt anew, the blocks of a bucket go to many tasks.
    return both.repartition(*pair).groupBy(*pair).applyInArrow(look, schema)


def _pairs_left(placed: DataFrame) -> DataFrame:
    """Pairs of different components that share a small bucket."""
    small = placed.where(f"members <= {SMALL}")
    strays = small.where("component <> main").select("bucket", F.col("node").alias("stray"), F.col("component").alias("away"))
    return saved(strays.join(small, "bucket").where("component <> away").select(
        F.least("stray", "node").alias("a"), F.greatest("stray", "node").alias("b")).distinct(), "pairs-left")


def _block_links(placed: DataFrame, sets: DataFrame, percent: int, probe: Probe) -> DataFrame:
    """Links between components that share a large bucket."""
    large = placed.where(f"members > {SMALL}").select("bucket", "node", "component", "main")
    sketches = saved(large.join(sets.select("node", "size", F.col("sketch").alias("payload")), "node"), "large-buckets")
    clumps = saved(_by_block(sketches, _live(probe), "bucket long, node long, component long, main long", F.lit(1),
                             BLOCK_SKETCHES).distinct(), "clumps")
    full = likely(sets.select("node", "size", F.col("shingles").alias("payload")), clumps)
    return _by_block(saved(clumps.join(full, "node"), "clump-sets"), _lookup(percent), "a long, b long",
                     F.octet_length("payload"), BLOCK_BYTES)


def _met(members: DataFrame, centre: DataFrame, turns: list[int]) -> DataFrame:
    """Pairs of each bucket's members with its hubs: one per turn, drawn from ``centre``."""
    draws = [F.min_by("node", F.xxhash64(F.lit(turn), "node")) for turn in turns]
    hubs = centre.groupBy("bucket").agg(F.array_distinct(F.array(*draws)).alias("hubs"))
    return saved(members.join(hubs, "bucket").select(F.explode("hubs").alias("a"), F.col("node").alias("b"))
                 .where("a <> b").distinct(), "hub-pairs")


def _linked(members: DataFrame, sets: DataFrame, percent: int, probe: Probe) -> DataFrame:
    """The components (``node``, ``component``) that all true links between members of a bucket form."""
    components = connected_components(_confirmed(_met(members, members, [0, 1]), sets, percent, probe))
    placed, before, turn = _placed(members, components), None, 2
    while True:
        # More hubs help only where a large component has formed.
        strays = placed.where(f"component <> main and main_size >= {LARGE}")
        left = strays.count()
        if not left or before and left > 0.7 * before:
            break
        found = _confirmed(_met(strays, placed.where("component = main"), [turn]), sets, percent, probe)
        components = _joined(components, found)
        placed, before, turn = _placed(members, components), left, turn + 1
    if placed.isEmpty():
        return components
    found = _confirmed(_pairs_left(placed), sets, percent, probe).union(_block_links(placed, sets, percent, probe))
    return _joined(components, found)


def classes_of(digests: DataFrame) -> DataFrame:
    """Digests of one document per distinct set; its row number ``node`` names the class.

    ``digests`` holds row, doc_id, text_hash, n_shingles, the set's 128-bit name key1 and key2, and
    whatever buckets are made of.
    """
    first = digests.where("n_shingles > 0").groupBy("key1", "key2").agg(F.min("row").alias("row"))
    return digests.join(first.select("row"), "row", "left_semi").withColumnRenamed("row", "node")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows (``node``, ``bucket``) of buckets with at least two members."""
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return saved(buckets.join(shared.select("bucket"), "bucket", "left_semi"), "buckets")


def grouped(docs: DataFrame, digests: DataFrame, members: DataFrame, make_sets: Callable, percent: int,
            probe: Probe) -> DataFrame:
    """Components of documents whose sets are at least ``percent`` similar.

    ``members`` holds the buckets of the classes; ``make_sets`` turns batches of ``node`` and
    ``text`` into ``node``, ``sketch`` and ``shingles``.  Returns doc_id, text_hash, n_shingles,
    component_id (the smallest doc_id that a chain of links reaches, the document's own included)
    and kept: whether this is the component's first document by id, those without id last.  Rows
    equal in id and text have the same result.  A document without words is on its own.
    """
    listed = digests.withColumnRenamed("row", "node").join(members.select("node").distinct(), "node", "left_semi")
    texts = only(docs.select("doc_id", "text"), listed.select("doc_id", "text_hash", "node"), "node")
    # A row that is repeated in full would appear once per copy.
    texts = texts.groupBy("node").agg(F.any_value("text").alias("text"))
    sets = saved(texts.mapInArrow(make_sets, "node long, sketch binary, shingles binary")
                 .withColumn("size", (F.octet_length("shingles") / 8).cast("long")), "shingle-sets")
    components = _linked(members, sets, percent, probe)

    key = ["key1", "key2"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    classes = digests.where("n_shingles > 0").groupBy(*key).agg(F.min("row").alias("node"), first)
    classes = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = classes.groupBy("component").agg(F.min("first").alias("first"))
    # Written first, the classes are the small side, and copies of one text can be split over tasks.
    chosen = saved(classes.drop("first").join(firsts, "component").select(*key, "first"), "classes")
    own = (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))) & (F.col("text_hash") == F.col("first.text_hash"))
    return digests.join(chosen, key, "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.when(F.col("first").isNull(), F.lit(True)).otherwise(own).alias("kept"))
