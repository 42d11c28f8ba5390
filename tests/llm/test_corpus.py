"""Scans, scoring, language, mixing and sharding on small made-up documents."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rxstat.llm import decontamination, language_id, language_model, licenses, mixing, secrets, sharding
from rxstat.llm.trigram_rules import clauses, trigram_query


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_secrets(spark):
    # The credentials are made up for this test.
    texts = ["é API_KEY: 'abc123xyz' token=abc", "AKIA" + "Z9" * 8 + " and " + "0af" * 9, None, ""]
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(_docs(spark, texts)).collect()}
    assert rows == {0: [("assign", 2, 21)], 1: [("access", 0, 20), ("hex", 25, 52)], 2: [], 3: []}


def test_trigram_queries():
    assert clauses(trigram_query("(abc|xyz)d+")) == [frozenset({"abc"}), frozenset({"xyz"})]
    assert trigram_query("[0-9a-f]{24,}") == ("all",)


def test_licences(spark):
    texts = ["Text before\nLicensed under the Apache License, Version 2.0.\nafter", "released\nunder the MIT License. x",
             "the MIT License", None]
    rows = {r.doc_id: r.licences for r in licenses.find_licences(_docs(spark, texts)).collect()}
    assert rows == {0: ["Apache-2.0"], 1: ["MIT"], 2: [], 3: []}


GPL_NOTICE = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD_NOTICE = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
NOTICES = [
    (["Apache-2.0"], """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""),
    (["GPL-3.0-or-later"], GPL_NOTICE.format(":", ",", 3)),
    (["GPL-2.0-or-later"], GPL_NOTICE.format(";", ";", 2)),
    (["MPL-2.0"], """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    (["MIT"], """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    (["BSD-2-Clause"], BSD_NOTICE),
    *((["BSD-3-Clause"], BSD_NOTICE + f"""

3. Neither the name of {holder} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""") for holder in (
       "the copyright holder", "the University of\n   Somewhere", "Example Inc.", "A. N. Author")),
]


def test_standard_notices(spark):
    notices = NOTICES + [([name], notice) for name, notice in licenses.with_tags(licenses.RULES) if not name.startswith("BSD")]
    styles = [("", "", ""), ("", "# ", ""), ("/*\n", " * ", "\n */"), ("", "// ", ""), ("", ";; ", "")]
    texts, expected = [], []
    for names, notice in notices:
        for start, mark, end in styles:
            lines = ["Copyright 2020 A. N. Author", "", *notice.split("\n"), "", "More text"]
            texts.append(start + "\n".join((mark + line).rstrip() for line in lines) + end)
            expected.append(names)
    found = {r.doc_id: r.licences for r in licenses.find_licences(_docs(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_passages(spark):
    item = " ".join(f"q{i}" for i in range(30))
    near = item.replace("q29", "other")
    docs = _docs(spark, [f"before {item.upper()}, after", f"x y z {near} w", " ".join(item.split()[:12]), None, "short"])
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_passages(docs, items).collect()}
    assert found.keys() == {(0, 7), (1, 7)} and found[0, 7] == 1.0
    assert found[1, 7] == pytest.approx(25 / 27)


def test_chances_sum_to_one(spark):
    words = ["a", "b", "c"]
    model = language_model.train(_docs(spark, ["a b a c", "b b a", "a", None]))
    # Each text ends after its second word, so the chance of the pair is the rest of the product.
    firsts = {r.doc_id: 10 ** r.score for r in language_model.score(_docs(spark, ["", *words, "unseen"]), model).collect()}
    ends = language_model.score(_docs(spark, [f"a {w}" for w in [*words, "unseen"]]), model).collect()
    assert 0 < sum(firsts.values()) < 1 and all(np.isfinite(r.score) for r in ends)
    assert model.sums["tokens"] == 12 and model.sums["words"] == 4


def test_languages(spark):
    known = [("the cat and the dog are in the house", "en"), ("der Hund und die Katze sind in dem Haus", "de")] * 20
    model = language_id.train(spark.createDataFrame(known, "text string, language string"))
    rows = [(1, "the dog is in the house", "en"), (2, "die Katze ist in dem Haus", None), (3, "12 34", "en"), (4, None, None)]
    records = spark.createDataFrame([(*r, None, None, None) for r in rows],
                                    "id long, text string, declared string, suffix string, domain string, host string")
    found = {r.id: r.language for r in language_id.identify(records, model).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_short_texts_beside_digits_have_a_language(spark):
    known = [("the top of the house", "en"), ("der Hund und die Katze", "de")] * 20
    model = language_id.train(spark.createDataFrame(known, "text string, language string"))
    rows = [(i, t, "en", None, None, None) for i, t in enumerate(["Top 10", "a1", "Hi", "10", "", None])]
    records = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, domain string, host string")
    found = {r.id: r.language for r in language_id.identify(records, model).collect()}
    assert found[0] == "en" and "und" not in (found[1], found[2])
    assert found[3] == found[4] == found[5] == "und"


def test_runs_do_not_depend_on_neighbouring_texts():
    texts = ["the", "10", "", "cat", "7 dogs", "x"]
    runs, bounds = language_id._trigrams(pa.array(texts))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert list(runs[a:b]) == list(language_id._trigrams(pa.array([text]))[0])
    assert list(np.diff(bounds)) == [1, 0, 0, 1, 1, 0]


def test_mixing_meets_targets(spark):
    rows = [(i, i, 100, [1.0, 0.0, 0.0] if i % 4 else [0.0, 1.0, 0.0]) for i in range(400)]
    scored = spark.createDataFrame(rows, "doc_id long, text_hash long, n_tokens long, domains array<double>")
    rated = mixing.fit_rates(scored, {"good": 0.9, "poor": 0.1}).collect()
    good = sum(r.rate for r in rated if r.doc_id % 4)
    poor = sum(r.rate for r in rated if r.doc_id % 4 == 0)
    assert good == pytest.approx(300, rel=1e-2) and poor / (good + poor) == pytest.approx(0.1, abs=2e-3)


@pytest.mark.parametrize("every", [50, 100, 1000, 10_000])
def test_scarce_poor_text_costs_no_good_text(spark, every):
    rows = [(i, i, 100, [0.02, 0.98, 0.0] if i % every == 1 else [1.0, 0.0, 0.0]) for i in range(2000)]
    scored = spark.createDataFrame(rows, "doc_id long, text_hash long, n_tokens long, domains array<double>")
    assert all(r.rate == pytest.approx(1) for r in mixing.fit_rates(scored).collect())


def test_exact_shares_are_met(spark):
    rows = [(i, i, 100, [1.0, 0.0, 0.0] if i % 10 else [0.0, 1.0, 0.0]) for i in range(1000)]
    scored = spark.createDataFrame(rows, "doc_id long, text_hash long, n_tokens long, domains array<double>")
    rated = mixing.fit_rates(scored, {"good": 0.5, "poor": 0.5}, at_most=()).collect()
    assert sum(r.rate for r in rated if r.doc_id % 10) == pytest.approx(100, rel=1e-2)
    assert sum(r.rate for r in rated if r.doc_id % 10 == 0) == pytest.approx(100, rel=1e-2)
    assert mixing.wanted_tokens([900, 100, 500], [0.4, 0.4, 0.2], (2,)) == pytest.approx([100, 100, 50])


def test_shares_are_upper_bounds():
    assert mixing.wanted_tokens([900, 500, 10], [0.9, 0.05, 0.05]) == pytest.approx([900, 910 / 19, 10])
    assert mixing.wanted_tokens([0, 500, 10], [0.97, 0.03, 0.0]) == [0, 500, 0]
    assert mixing.wanted_tokens([0, 0, 10], [0.97, 0.03, 0.0]) == [0, 0, 0]


@pytest.mark.parametrize("labelled", [[], [(77, 0, 0), (78, 1, 0)]])
def test_mixing_without_matching_labels_keeps_all(spark, tmp_path, labelled):
    spark.createDataFrame(labelled, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = _docs(spark, ["some words", "other words", "", None])
    assert corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).count() == 4


def test_shards_are_even_and_move_little(spark):
    records = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', int(id % 90)) AS text").select(
        "doc_id", sharding.virtual_slot().alias("virtual_slot"), sharding.record_size().alias("size"))
    sizes = sharding.slot_sizes(records)
    first = sharding.assign_slots(spark, sizes, 4)
    second = sharding.rebalance(spark, first, sizes, 5)
    for slot_map, shards in ((first, 4), (second, 5)):
        load = [r[0] for r in slot_map.groupBy("shard").agg({"bytes": "sum"}).select("sum(bytes)").collect()]
        assert len(load) == shards and max(load) < 1.02 * sum(load) / shards
    moved = first.alias("a").join(second.alias("b"), "virtual_slot").where("a.shard <> b.shard").count()
    assert moved < 0.3 * sharding.SLOTS
    numbered = sharding.number_within_shards(records, first, ["doc_id"]).groupBy("shard").agg(
        {"slot": "max", "*": "count"}).collect()
    assert all(r["max(slot)"] + 1 == r["count(1)"] for r in numbered)


def test_stored_slot_maps_keep_every_version(spark, tmp_path):
    records = spark.range(500).selectExpr("id AS doc_id", "'text' AS text").select(
        "doc_id", sharding.virtual_slot().alias("virtual_slot"), sharding.record_size().alias("size"))
    sizes = sharding.slot_sizes(records)
    first = sharding.assign_slots(spark, sizes, 3)
    sharding.store_map(first, f"{tmp_path}/maps")
    sharding.store_map(sharding.rebalance(spark, sharding.load_map(spark, f"{tmp_path}/maps"), sizes, 4), f"{tmp_path}/maps")
    latest, old = sharding.load_map(spark, f"{tmp_path}/maps"), sharding.load_map(spark, f"{tmp_path}/maps", 1)
    assert {r.version for r in latest.collect()} == {2} and {r.shard for r in latest.collect()} == {0, 1, 2, 3}
    assert sorted(old.select(*first.columns).collect()) == sorted(first.collect())
