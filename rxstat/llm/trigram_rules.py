"""Boolean trigram queries that a regular expression implies.

Whatever text matches the pattern must satisfy the query, so texts that fail it need no regular
expression at all.  A query is a nested tuple: ``("all", ...)``, ``("any", ...)`` or a trigram;
``("all",)`` holds for every text.  Patterns and texts are compared in lower case.
"""

from __future__ import annotations

import re._constants as ops
from itertools import product
from re import _parser

ALL = ("all",)
_MOST = 64


def _joined(kind: str, parts: list) -> tuple | str:
    if kind == "any" and ALL in parts:
        return ALL
    flat = []
    for part in parts:
        flat += part[1:] if part[0] == kind else [part]
    flat = list(dict.fromkeys(flat))
    return flat[0] if len(flat) == 1 else (kind, *flat)


def _of_strings(strings: set[str]) -> tuple | str:
    """What holds if one of the strings occurs; strings that contain another one add nothing."""
    least = [s for s in sorted(strings) if not any(t != s and t in s for t in strings)]
    return _joined("any", [_joined("all", [s[i:i + 3] for i in range(len(s) - 2)]) for s in least])


def _strings(op, arg) -> set[str] | None:
    """All texts that a pattern element can match, if they are few."""
    if op is ops.LITERAL:
        return {chr(arg).lower()}
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in arg):
        return {chr(value).lower() for _, value in arg}
    if op is ops.SUBPATTERN:
        return _sequence_strings(arg[-1])
    if op is ops.BRANCH:
        found = [_sequence_strings(branch) for branch in arg[1]]
        return None if None in found else set().union(*found)
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[1] is not ops.MAXREPEAT and arg[1] <= 4:
        inner = _sequence_strings(arg[2])
        if inner is not None and len(inner) ** arg[1] <= _MOST:
            return {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(sorted(inner), repeat=n)}
    return {""} if op is ops.AT else None


def _sequence_strings(items) -> set[str] | None:
    out = {""}
    for op, arg in items:
        found = _strings(op, arg)
        if found is None or len(out) * len(found) > _MOST:
            return None
        out = {a + b for a in out for b in found}
    return out


def _query(items) -> tuple | str:
    parts, run = [], {""}
    for op, arg in items:
        found = _strings(op, arg)
        if found is not None and len(run) * len(found) <= _MOST:
            run = {a + b for a in run for b in found}
            continue
        parts.append(_of_strings(run))
        run = found if found is not None else {""}
        if found is None:
            if op is ops.SUBPATTERN:
                parts.append(_query(arg[-1]))
            elif op is ops.BRANCH:
                parts.append(_joined("any", [_query(branch) for branch in arg[1]]))
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[0] > 0:
                parts.append(_query(arg[2]))
    return _joined("all", [*parts, _of_strings(run)])


def trigram_query(pattern: str) -> tuple | str:
    """The query that every text matching ``pattern`` satisfies."""
    return _query(_parser.parse(pattern))


def trigrams(query: tuple | str) -> set[str]:
    """All trigrams that a query names."""
    return {query} if isinstance(query, str) else set().union(*map(trigrams, query[1:]))


def clauses(query: tuple | str) -> list[frozenset[str]]:
    """The query as alternatives: it holds if all trigrams of one of these sets occur."""
    if isinstance(query, str):
        return [frozenset([query])]
    parts = [clauses(part) for part in query[1:]]
    if query[0] == "any":
        found = {c for part in parts for c in part}
    else:
        found = {frozenset().union(*chosen) for chosen in product(*parts)}
    return sorted((c for c in found if not any(d < c for d in found)), key=sorted)
