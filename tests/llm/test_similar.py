"""Similar documents against brute force, on made-up texts around the threshold."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from rxstat.llm import bucket_links, near_dedup, ngram_join


def _texts():
    draw = random.Random(5)
    common = [f"c{i}" for i in range(60)]
    texts = ["", None, " \t\n", "one", "ONE", "two words", "\x00 x \x00 x y z"]
    for length in (8, 12, 20, 45, 110, 130, 300, 900):
        base = [f"w{draw.randrange(5000)}" for _ in range(length)]
        if length > 100:
            base[20:80] = common
        for changes in (0, 0, 1, 1, 2, 4, length // 60, length // 45, length // 40):
            words = list(base)
            for _ in range(changes):
                at = draw.randrange(len(words))
                words[at:at + 1] = draw.choice([[], ["new"], [words[at], "more"]])
            texts.append(draw.choice([" ", "\n", " \t"]).join(words))
        texts.append(" ".join(base[:int(length * 0.82)]))
        texts.append(" ".join(base[:int(length * 0.79)]).upper())
    return texts


TEXTS = _texts()


def _sets(size):
    for text in TEXTS:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def _components(sets, percent):
    least = list(range(len(sets)))
    links = [(i, j) for i, j in combinations(range(len(sets)), 2)
             if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0]
    for _ in sets:
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    return least


@pytest.mark.parametrize("find", [ngram_join.join_similar, near_dedup.find_near_copies])
@pytest.mark.parametrize("size,percent", [(5, 80), (3, 85)])
def test_components_match_brute_force(spark, find, size, percent):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    sets = list(_sets(size))
    rows = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find(docs, size, percent).collect()}
    assert rows == {i: (len(sets[i]), c, c == i) for i, c in enumerate(_components(sets, percent))}


@pytest.mark.parametrize("find", [ngram_join.join_similar, near_dedup.find_near_copies])
def test_missing_and_repeated_ids(spark, find):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (None, " ".join(words[:-2])), (7, " ".join(words[:-1])), (7, "other text"),
            (8, "alone"), (8, "alone"), (None, "a b c"), (None, "A b c"), (None, None)]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, node string, bucket int")
    found = sorted(((r.component_id, r.n_shingles, r.kept) for r in find(docs).collect()), key=str)
    assert found == sorted([(7, 96, False), (7, 94, False), (7, 95, True), (7, 1, True), (8, 1, True), (8, 1, True),
                            (None, 1, True), (None, 1, False), (None, 0, True)], key=str)
    assert find(docs.limit(0)).count() == 0


def test_sketches_bound_the_difference():
    draw = np.random.default_rng(3)
    for size in (4, 9, 33, 120, 127, 128, 700, 5000):
        for _ in range(40):
            one = np.unique(draw.integers(0, 2**64, size, np.uint64))
            dropped = int(draw.integers(0, len(one) // 9 + 1))
            added = ngram_join.most_differing(len(one), len(one), 80) - dropped
            two = np.unique(np.concatenate([draw.permutation(one)[dropped:], draw.integers(0, 2**64, max(0, added), np.uint64)]))
            differ = len(np.setxor1d(one, two))
            assert ngram_join.differing_bits(*map(ngram_join.folded_sketch, (one, two))) <= differ
            if 0 < differ <= ngram_join.most_differing(len(one), len(two), 80):
                bounds = np.array([0, len(one), len(one) + len(two)])
                first, second = ngram_join.sketch_parts(np.concatenate([one, two]), bounds, 80)
                assert len(np.intersect1d(first, second))


def _links(spark, sets, buckets, most):
    """Components by :mod:`rxstat.llm.bucket_links`, which may look at ``most`` sets at a time."""
    def probe(sketches, sizes):
        assert len(sketches) <= most
        return lambda sketch, size: np.ones(len(sketches), bool)

    rows = [(i, bytes(4), np.array(sorted(s), np.uint64).tobytes(), len(s)) for i, s in enumerate(sets)]
    found = bucket_links._linked(spark.createDataFrame(buckets, "node long, bucket long"),
                                 spark.createDataFrame(rows, "node long, sketch binary, shingles binary, size long"), 80, probe)
    return {tuple(r) for r in found.collect()}


def test_a_chain_of_buckets_is_not_compared_as_a_whole(spark):
    sets = [{10 * i + k for k in range(5)} for i in range(60)]
    # Each bucket has one member in common with the next.
    assert _links(spark, sets, [(i + k, i) for i in range(59) for k in (0, 1)], most=2) == set()


@pytest.mark.parametrize("members", [20, 80])
def test_every_link_within_a_bucket_is_found(spark, members):
    # Sets 2i and 2i + 1 are similar, and no others.
    sets = [{100 * (i // 2) + k for k in range(9 + i % 2)} for i in range(members)]
    assert _links(spark, sets, [(i, 0) for i in range(members)], members) == {(i + 1, i) for i in range(0, members, 2)}


def test_sets_that_share_many_buckets_are_compared_once(spark, monkeypatch):
    compared, by_block = [], bucket_links._by_block

    def counted(placed, *rest):
        compared.append(placed.count())
        return by_block(placed, *rest)

    monkeypatch.setattr(bucket_links, "_by_block", counted)
    sets = [{100 * (i // 2) + k for k in range(9 + i % 2)} for i in range(80)]
    found = _links(spark, sets, [(i, bucket) for i in range(80) for bucket in range(5)], 80)
    assert found == {(i + 1, i) for i in range(0, 80, 2)}
    # Sketches are compared in every bucket, full sets in one.
    assert compared == [400, 80]
