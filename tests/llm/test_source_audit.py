"""The source audit against a plain count over made-up documents."""

import random
import re
from collections import Counter

import pytest

from rxstat.llm.source_audit import audit_sources


def _documents():
    draw = random.Random(11)
    words = ["the", "The", "of", "été", "naïve", "x", "zz", "ab"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(draw.choices(words[:draw.randrange(4, 28)], k=draw.randrange(0, 40))) + draw.choice(["", "!", "-it's 5"]),
             draw.choice(["en", "de"]), draw.choice(["a", "b", "Ä", "c"])) for _ in range(60)]
    return rows + [(None, "en", "empty"), ("", None, None), ("one two three", "fr", "x"), ("one two", "fr", None),
                   ("the " * 5000, "en", "a"), ("the of", "en", "a"), ("the of", "en", "a")]


def _expected(rows, most):
    rows = [tuple(v or "" for v in r) for r in rows]
    found = [(Counter(re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))), l, s)
             for t, l, s in rows]
    out = set()
    for lang in {l for _, l, _ in rows}:
        holders = Counter(w for c, l, _ in found if l == lang for w in c)
        kept = [w for w, n in holders.items() if n >= 3]
        groups = {s: Counter() for _, l, s in rows if l == lang}
        for c, l, s in found:
            if l == lang:
                groups[s].update({w: n for w, n in c.items() if holders[w] >= 3})

        def shares(counts):
            size = sum(counts.values()) + len(kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // size for w in kept}

        whole = shares(sum(groups.values(), Counter()))
        own = {s: shares(c) for s, c in groups.items()}

        def add(source, part, values):
            for rank, (item, value) in enumerate(sorted(values, key=lambda v: (-v[1], v[0].encode())), 1):
                out.add((lang, source, part, item, value, rank)) if part == "pair" or rank <= most else None

        for s in groups:
            add(s, "pair", [(o, sum((own[s][w] - own[o][w]) ** 2 // own[o][w] for w in kept)) for o in groups if o != s])
            add(s, "term", [(w, (own[s][w] - whole[w]) ** 2 // whole[w]) for w in kept
                            if groups[s][w] and own[s][w] > whole[w]])
    return out


@pytest.mark.parametrize("most", [200, 3])
def test_matches_plain_counts(spark, most):
    rows = _documents()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    found = audit_sources(docs.repartition(4), most_terms=most)
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"),
                            ("value", "bigint"), ("rank", "int")]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(rows, most)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
