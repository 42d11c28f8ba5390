"""Exact decimal arithmetic: parsing, ratios and the two rounding rules.

Money is summed as decimals so that totals are exact.  Ratios divide
decimals cast to a width that keeps enough scale, and are rounded once at
the end.  Reports follow SQL rounding (half away from zero, ``round``);
pandas-style outputs round half to even (``bround``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Width used to parse numeric field text; wide enough for any single value.
PARSE_TYPE = DecimalType(30, 8)
# Widths used before dividing: they keep 14+ fractional digits in the quotient.
MONEY_DIV = DecimalType(20, 2)
COUNT_DIV = DecimalType(20, 0)


def parse_number(c: Column | str) -> Column:
    """Parse field text as an exact decimal; non-numeric text raises under ANSI mode.

    A plain cast keeps the expression inside generated code; sessions built
    with :func:`rxstat.session.build_session` keep ANSI mode on.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(PARSE_TYPE)


def ratio(num: Column, den: Column, num_type: DecimalType = MONEY_DIV,
          den_type: DecimalType = COUNT_DIV) -> Column:
    """Exact ``num / den``; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast(num_type), den.cast(den_type))


def pct(part: Column, total: Column, dtype: DecimalType = MONEY_DIV) -> Column:
    """Exact ``part * 100 / total``; NULL when ``total`` is 0 or NULL."""
    return F.try_divide(part.cast(dtype) * F.lit(100), total.cast(dtype))


def pct_change(new: Column, old: Column, dtype: DecimalType = MONEY_DIV) -> Column:
    """Exact ``(new - old) / old * 100``; NULL when ``old`` is 0 or NULL."""
    return F.try_divide((new.cast(dtype) - old.cast(dtype)) * F.lit(100), old.cast(dtype))


def sql_round(c: Column, places: int) -> Column:
    """SQL ROUND on an exact value: half away from zero, as a double."""
    return F.round(c, places).cast("double")


def half_even(c: Column, places: int) -> Column:
    """pandas-style rounding: half to even."""
    return F.bround(c, places)


def fdiv(num: Column, den: Column) -> Column:
    """Floating-point division, NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
