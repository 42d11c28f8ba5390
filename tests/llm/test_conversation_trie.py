"""The prefix tree against a plain dictionary of prefixes, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from rxstat.llm.conversation_trie import build_trie, end_digests, medians_first

TURNS = "conv_id long, turns array<struct<role:string,text:string>>, node string"


def _conversations():
    draw = random.Random(2)
    turns = [("user", "hi there"), ("assistant", "hi there"), ("user", "  two\twords "), ("user", ""), ("", "user"), ("userhi", " there")]
    rows = [[draw.choice(turns[:draw.randrange(2, 7)]) for _ in range(draw.randrange(0, 6))] for _ in range(150)]
    rows += [[], [turns[0]] * 300, [turns[0]] * 299] + [[turns[1], turns[0]]] * 80
    return {i * 3 - 50: r for i, r in enumerate(rows)}


def _expected(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        parents = {p[:-1] for p in below if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        out.add((len(prefix), min(convs), min(members[prefix[:-1]]) if prefix else None, len(convs),
                 sum(len(p) == len(prefix) + 1 for p in below), sum(p not in parents for p in below), saved,
                 hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return out


@pytest.mark.parametrize("turns_per_shard", [100_000, 60])
def test_matches_plain_prefixes(spark, turns_per_shard):
    conversations = _conversations()
    rows = [(c, t, "x") for c, t in conversations.items()] + [(None, [("user", "no id")], "x")]
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    found = build_trie(table, turns_per_shard).join(end_digests(table), "node", "left").select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _expected(conversations)


def test_missing_values_and_no_conversations(spark):
    rows = [(5, [(None, None), ("", "")], None), (5, [("", ""), (None, "")], None), (7, None, None)]
    found = build_trie(spark.createDataFrame(rows, TURNS)).orderBy("depth").select("depth", "conv_id", "n_convs").collect()
    assert list(map(tuple, found)) == [(0, 5, 3), (1, 5, 2), (2, 5, 2)]
    assert build_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_every_position_once():
    assert sorted(medians_first(37)) == list(range(37)) and next(medians_first(37)) == 18
