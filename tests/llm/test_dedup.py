"""De-duplication against brute force, on small rows with nulls, repeats and very long texts."""

import hashlib
import re
from itertools import combinations

import pyarrow as pa
import pytest

from rxstat.llm import exact_dedup, line_dedup, near_dedup
from rxstat.llm.words import word_hashes

WORDS = [f"w{i}" for i in range(400)]
# Made-up texts: an original, near copies with one changed word each, copies, and odd ones.
ORIGINAL = WORDS[:120]
TEXTS = [" ".join(ORIGINAL)] + [" ".join(ORIGINAL[:k] + ["changed"] + ORIGINAL[k + 1:]) for k in range(5, 110, 9)]
TEXTS += [" ".join(ORIGINAL).upper(), " ".join(ORIGINAL).replace(" ", "\n"), "", None, "one", "one", "two words",
          " ".join(WORDS[200:260]), "A shared line here\nown text of seven", "another\n a SHARED line here \nmore",
          "a shared line here\na shared line here", "é" * 70_000, "é" * 70_000 + " ", " \t\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "one", "y"), (2, TEXTS[2], "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3)


def _words(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_hash_alike_only_if_equal():
    texts = ["Aa aA b", None, "", "x" * 65 + " " + "x" * 66, " b\taa "]
    hashes, bounds = word_hashes(pa.array(texts))
    assert bounds.tolist() == [0, 3, 3, 3, 5, 7]
    names = [w for t in texts for w in _words(t)]
    assert all((a == b) == (names[i] == names[j]) for (i, a), (j, b) in combinations(enumerate(hashes), 2))


def test_near_copies_match_brute_force(docs):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = _words(t)
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    best = {i: i for i in sets}
    for _ in sets:
        for i, j in combinations(sets, 2):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0:
                best[i] = best[j] = min(best[i], best[j])
    rows = near_dedup.find_near_copies(docs, size=3, percent=85).collect()
    assert len(rows) == len(TEXTS) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {
        i: (len(sets[i]), best[i]) for i in sets}


def test_exact_copies(docs):
    rows = exact_dedup.find_copies(docs).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.text_sha256, []).append(r)
    for i, t in enumerate(TEXTS):
        assert hashlib.sha256(re.sub("[\x20\x09-\x0D]", "", t or "").encode()).hexdigest() in groups
    assert len(rows) == len(TEXTS) + 2
    for group in groups.values():
        assert sum(r.kept for r in group) == 1 and {r.group_size for r in group} == {len(group)}
    # Of the two long texts the one with one more character stays.
    long = hashlib.sha256(("é" * 70_000).encode()).hexdigest()
    assert {r.keep_id for r in groups[long]} == {TEXTS.index("é" * 70_000 + " ")}


def test_repeated_lines(docs):
    first = TEXTS.index("A shared line here\nown text of seven")
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert (rows[first].text, rows[first].n_dropped) == (TEXTS[first], 0)
    assert (rows[first + 1].text, rows[first + 1].n_dropped) == ("another\nmore", 1)
    assert (rows[first + 2].text, rows[first + 2].n_lines, rows[first + 2].n_dropped) == ("", 2, 2)


@pytest.mark.parametrize("find", [exact_dedup.find_copies, near_dedup.find_near_copies, line_dedup.drop_repeated_lines])
def test_no_documents(spark, find):
    assert find(spark.createDataFrame([], "doc_id long, text string")).count() == 0
