"""Text cleaning expressions: missing-value tokens, white space, title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that a CSV reader treats as a missing value, compared exactly.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A"]

# The five fields a landing file must provide, in reporting order.
REQUIRED_FIELDS = ["year_month", "region_name", "bnf_chemical_substance", "items", "nic"]


def is_missing(c: Column | str) -> Column:
    """True when the field is null or one of the missing-value tokens.

    The tokens are one array, which compiles to a short loop instead of a comparison per token.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.array_contains(F.array(*map(F.lit, MISSING_TOKENS)), c)


def present(c: Column | str) -> Column:
    """The field text, or NULL when it is missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~is_missing(c), c)


# Unicode White_Space characters: tab..carriage return, space, next line, no-break space,
# ogham space mark, en quad..hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space.
WHITE_SPACE = ["\t", "\n", "\x0b", "\x0c", "\r", " ", "\x85", "\xa0", "\u1680",
               "\u2000", "\u2001", "\u2002", "\u2003", "\u2004", "\u2005", "\u2006", "\u2007",
               "\u2008", "\u2009", "\u200a", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...).

    ``trim`` only removes ASCII spaces, so a Unicode-aware regex is used, and
    only on values whose first or last character is white space; clean
    values skip the regex.
    """
    c = F.col(c) if isinstance(c, str) else c
    padded = F.substring(c, 1, 1).isin(WHITE_SPACE) | F.substring(c, -1, 1).isin(WHITE_SPACE)
    return F.when(padded, F.regexp_replace(c, r"(?U)^\s+|\s+$", "")).otherwise(c)


def title_case(c: Column | str) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter.

    Every other letter is lower-cased, so ``STOKE-UPON-MERE`` becomes
    ``Stoke-Upon-Mere`` and ``KING'S WOLD`` becomes ``King'S Wold``.  The text
    is split after each non-letter; each piece starts with the letter to
    capitalise and ``initcap`` handles it.
    """
    c = F.col(c) if isinstance(c, str) else c
    pieces = F.split(c, r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def missing_list(cols: list[str]) -> Column:
    """Names of the fields among ``cols`` that are missing, in the given order."""
    return F.filter(
        F.array(*[F.when(is_missing(n), F.lit(n)) for n in cols]),
        lambda x: x.isNotNull())
