"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect).

The fragments restate, in SQL, the cleaning rules of the staging operators:
missing-value tokens, Unicode white-space stripping, title case, and exact
half-away-from-zero division on scaled integers.
"""

from __future__ import annotations

from rxstat.functions.text import MISSING_TOKENS

TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
WS_CLASS = r"[\s\x0B\x85\p{Z}]"


def miss(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKENS_SQL}) THEN NULL ELSE {c} END"


def is_miss(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({TOKENS_SQL}))"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def title(c: str) -> str:
    return (f"array_to_string(list_transform(range(1, length({c}) + 1), lambda i: "
            f"CASE WHEN i = 1 OR NOT regexp_matches(substr({c}, i - 1, 1), '\\pL') "
            f"THEN upper(substr({c}, i, 1)) ELSE lower(substr({c}, i, 1)) END), '')")


def half_up(n: str, d: str, places: int) -> str:
    """Exact ``n / d`` rounded half away from zero to ``places``, as DOUBLE.

    ``n`` and ``d`` must be exact integers (HUGEINT).
    """
    f = 10 ** places
    return (f"(CASE WHEN ({d}) = 0 OR ({d}) IS NULL OR ({n}) IS NULL THEN NULL ELSE "
            f"sign({n}) * sign({d}) * ((2 * abs(({n}) * {f}) + abs({d})) // (2 * abs({d})))"
            f" / {f}.0 END)")


def cents(c: str) -> str:
    return f"CAST(({c}) * 100 AS HUGEINT)"


def whole(c: str) -> str:
    return f"CAST({c} AS HUGEINT)"


REQUIRED = ["year_month", "region_name", "bnf_chemical_substance", "items", "nic"]
REQUIRED_HEADER = ["YEAR_MONTH", "REGION_NAME", "BNF_CHEMICAL_SUBSTANCE", "ITEMS", "NIC"]

READABLE_SQL = ("f.size_bytes > 0 AND list_has_any(f.header, ["
                + ", ".join("'" + h + "'" for h in REQUIRED_HEADER) + "])")

LINES_SQL = (
    "SELECT DISTINCT r.path, r.line_no, "
    + ", ".join(f"CASE WHEN list_contains(f.header, '{h}') THEN r.{c} END AS {c}"
                for c, h in zip(REQUIRED, REQUIRED_HEADER))
    + f" FROM pca_rows r JOIN landing_files f ON r.path = f.path WHERE {READABLE_SQL}"
)

CLEAN_SQL = (
    "SELECT path, line_no, "
    f"{miss('year_month')} AS year_month, "
    f"{strip(miss('region_name'))} AS region_name, "
    f"{strip(miss('bnf_chemical_substance'))} AS bnf_chemical_substance, "
    f"{miss('items')} AS items, {miss('nic')} AS nic FROM lines"
)

STAGED_BODY_SQL = (
    "SELECT CAST(substr(year_month, 1, 4) AS INTEGER) AS year, "
    "strftime(strptime(year_month, '%Y%m'), '%Y-%m') AS year_month, "
    "region_name, bnf_chemical_substance, "
    "CAST(trunc(SUM(items)) AS BIGINT) AS items, "
    "CAST(round_even(SUM(nic), 2) AS DECIMAL(18,2)) AS nic "
    f"FROM (SELECT year_month, {title('region_name')} AS region_name, bnf_chemical_substance, items, nic "
    "FROM (SELECT year_month, region_name, bnf_chemical_substance, "
    "SUM(CAST(items AS DECIMAL(30,8))) AS items, SUM(CAST(nic AS DECIMAL(30,8))) AS nic "
    "FROM clean WHERE year_month IS NOT NULL AND region_name IS NOT NULL "
    "AND bnf_chemical_substance IS NOT NULL AND items IS NOT NULL AND nic IS NOT NULL "
    "AND bnf_chemical_substance IN (SELECT bnf_chemical_substance FROM formulary) GROUP BY 1, 2, 3) p) k "
    "GROUP BY 1, 2, 3, 4"
)

# CTE prefix giving the staged rows as ``staged``.
WITH_STAGED = (f"WITH lines AS ({LINES_SQL}), clean AS ({CLEAN_SQL}), "
               f"staged AS ({STAGED_BODY_SQL}) ")

EXPLORE_BODY_SQL = (
    "SELECT CAST(substr(year_month, 1, 4) AS INTEGER) AS year, "
    "strftime(strptime(year_month, '%Y%m'), '%Y-%m') AS year_month, "
    "region_name, bnf_chemical_substance, "
    "CAST(trunc(COALESCE(SUM(CAST(items AS DECIMAL(30,8))), 0)) AS BIGINT) AS items, "
    "COALESCE(CAST(SUM(CAST(nic AS DECIMAL(30,8))) AS DOUBLE), 0.0) AS cost "
    f"FROM (SELECT {miss('year_month')} AS year_month, {miss('region_name')} AS region_name, "
    f"{miss('bnf_chemical_substance')} AS bnf_chemical_substance, {miss('items')} AS items, "
    f"{miss('nic')} AS nic FROM lines) c "
    "WHERE year_month IS NOT NULL AND region_name IS NOT NULL AND bnf_chemical_substance IS NOT NULL "
    "AND bnf_chemical_substance IN (SELECT bnf_chemical_substance FROM formulary) "
    "GROUP BY 1, 2, 3, 4"
)

# CTE prefix giving the exploratory rows as ``explore``.
WITH_EXPLORE = f"WITH lines AS ({LINES_SQL}), explore AS ({EXPLORE_BODY_SQL}) "
