"""Licence recognition from known sentences and ordered rules.

Texts are cut into sentences and normalised.  Known licence sentences become identifiers, all others
fall away.  A licence is present if its rule's identifiers occur in the rule's order.  Everything
runs as column expressions within one scan; no rows are exchanged.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With the punctuation of either version's notice, as both are used with either.
GPL = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU General Public License"
       " as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
       " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty"
       " of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.")
BSD = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
       " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
       " in the documentation and/or other materials provided with the distribution.")
# Rules: an SPDX identifier and the wording of a notice, whose sentences must occur in this order.
RULES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
            " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,"
            " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
            " furnished to do so, subject to the following conditions:\n\n"
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License version 3."),
    *((f"GPL-{version}.0-or-later", GPL.format(first, second, version)) for version in (3, 2) for first in ":;" for second in ",;"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("BSD-3-Clause", BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
                           " products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", BSD),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
# A clause that names the licensor, over one or more lines, and the wording that stands for it in the rules.
NAMED = (r"(?is)\bneither\W+the\W+names?\W+of\W.{1,300}?\Wnor\W+the\W+names\W+of\W+(?:its|their|the|any)\W+contributors\b",
         "Neither the name of the copyright holder nor the names of its contributors")
# A sentence ends at a full stop, question or exclamation mark or semicolon before white space, but
# not after the "v." of a version, and at a line without letters and digits, such as a blank one or
# an empty comment.  A notice may be wrapped over lines or stand on a line of its own, so texts are
# cut twice: with single line breaks as spaces, and with each line break as an end.
MARKS = r"(?<!\b[vV])[.?!;]+(?=\s|$)"
WRAPPED = MARKS + r"|\n[^A-Za-z0-9\n]*(?=\n)"
BY_LINE = MARKS + r"|\n"
# Semicolons that begin a line mark a comment and end no sentence.
COMMENT = r"(?m)^[ \t]*;+"


def normalised(sentence: Column) -> Column:
    """Lower case, with one space for each run of characters other than a-z and 0-9."""
    return F.btrim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def sentences(notice: str) -> list[str]:
    """The normalised sentences of a notice, cut as texts are."""
    cut = (re.sub("[^a-z0-9]+", " ", s.lower()).strip() for s in re.split(WRAPPED, notice))
    return [s for s in cut if s]


def with_tags(rules: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The rules, and one for the machine-readable tag line of each licence."""
    return rules + [(n, f"SPDX-License-Identifier: {n}") for n in dict.fromkeys(name for name, _ in rules)]


def known_sentences(rules: list[tuple[str, list[str]]]) -> dict[str, int]:
    """An identifier for each distinct sentence of the rules."""
    return {s: i for i, s in enumerate(dict.fromkeys(chain.from_iterable(r[1] for r in rules)), 1)}


def _sequence(text: Column, end: str, known: dict[str, int]) -> Column:
    """The identifiers of the known sentences in a text, in order."""
    ids = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    hits = F.filter(F.transform(F.split(text, end), normalised), lambda s: s.isin(*known))
    return F.transform(hits, lambda s: ids[s])


def _longer(ids: str, rules: list[tuple[str, str]], name: str) -> list[str]:
    """The identifiers of other licences' rules that contain a rule and go on."""
    return [other for n, other in rules if n != name and other != ids and f"|{ids}|" in f"|{other}|"]


def find_licences(docs: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """The licences that each document names or quotes.

    Returns one row per document: doc_id, ``licences`` (sorted SPDX identifiers without repeats,
    empty if there are none) and ``sentence_ids``, the known sentences found.  A rule matches if
    its sentences occur in order, whatever stands between them.  If another licence's rule contains it
    and matches as well, only that one is named.  Null texts have no licence.
    """
    cut = [(name, sentences(notice)) for name, notice in with_tags(rules)]
    known = known_sentences(cut)
    text = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), COMMENT, ""), *map(F.lit, NAMED))
    found = docs.select("doc_id", _sequence(text, WRAPPED, known).alias("wrapped"),
                        _sequence(text, BY_LINE, known).alias("by_line"))

    def matched(ids: str) -> Column:
        pattern = r"\|" + r"\|(?:\d+\|)*".join(ids.split("|")) + r"\|"
        return reduce(or_, (F.concat(F.lit("|"), F.array_join(c, "|"), F.lit("|")).rlike(pattern) for c in ("wrapped", "by_line")))

    coded = [(name, "|".join(str(known[s]) for s in wanted)) for name, wanted in cut]
    named = [F.when(reduce(lambda met, more: met & ~matched(more), _longer(ids, coded, name), matched(ids)), F.lit(name))
             for name, ids in coded]
    any_hit = F.size("wrapped") + F.size("by_line") > 0
    none = F.array().cast("array<string>")
    return found.select(
        "doc_id",
        F.when(any_hit, F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))).otherwise(none).alias("licences"),
        F.array_sort(F.array_union("wrapped", "by_line")).alias("sentence_ids"))
