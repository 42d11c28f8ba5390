"""Lasting price shifts and savings by switching, on small made-up rows."""

from decimal import Decimal

import numpy as np
import pytest

from rxstat.operators.price_breaks import price_breaks
from rxstat.operators.switching import switch_savings

STAGED = "year int, year_month string, region_name string, bnf_chemical_substance string, items long, nic decimal(18,2)"


def _month(i):
    return f"{2021 + i // 12}-{i % 12 + 1:02d}"


def _best_split(months):
    """(month, mean before, mean after) with the least squared distances, by trying every split."""
    cpi = np.array([nic / items for _, items, nic in months])
    squares = [((cpi[:k] - cpi[:k].mean()) ** 2).sum() + ((cpi[k:] - cpi[k:].mean()) ** 2).sum()
               for k in range(6, len(cpi) - 5)]
    k = 6 + next(i for i, s in enumerate(squares) if s <= min(squares) * (1 + 1e-9))
    return months[k][0], cpi[:k].mean(), cpi[k:].mean(), sum(cpi[:k].mean() * i - n for _, i, n in months[k:])


def test_price_breaks_match_trying_every_split(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(30):
        rows.append((2021, _month(i), "A", "Falls", 100, Decimal(400 if i < 14 else 150) + int(rng.integers(0, 30))))
        rows.append((2021, _month(i), "B", "Falls", 0 if i == 3 else 50, Decimal(int(rng.integers(150, 170)))))
        rows.append((2021, _month(i), "A", "Constant", 10, Decimal("33.30")))
        if i < 11:
            rows.append((2021, _month(i), "A", "Short", 10, Decimal(10 + i)))
    got = {r.bnf_chemical_substance: r for r in price_breaks(spark.createDataFrame(rows, STAGED)).collect()}
    assert set(got) == {None, "Falls"}
    for name, r in got.items():
        months = [(m, sum(x[4] for x in mine), float(sum(x[5] for x in mine))) for m in sorted({x[1] for x in rows})
                  if (mine := [x for x in rows if x[1] == m and name in (None, x[3])])]
        month, before, after, saved = _best_split(months)
        assert r.break_month == month
        assert (r.cpi_before, r.cpi_after, r.saved) == pytest.approx((before, after, saved))
        assert r.pct_change == pytest.approx((after - before) / before * 100)


def test_earliest_of_equal_breaks_and_months_without_items(spark):
    rows = [(2021, _month(i), "A", "Swings", 10, Decimal(20 if 6 <= i < 12 else 10)) for i in range(18)]
    rows.append((2023, "2023-01", "A", "Swings", 0, Decimal(5)))
    for r in price_breaks(spark.createDataFrame(rows, STAGED)).collect():
        assert (r.break_month, r.cpi_before, r.cpi_after) == ("2021-07", 1.0, 1.5)
    assert price_breaks(spark.createDataFrame([], STAGED)).collect() == []


def test_switch_savings_add_up_to_the_national_ones(spark):
    rows = [(2025, "2025-01", "A", "X", 10, Decimal(50)), (2025, "2025-02", "B", "X", 30, Decimal(90)),
            (2025, "2025-01", "A", "Y", 20, Decimal(40)), (2025, "2025-01", "B", "Z", 5, Decimal(9)),
            (2025, "2025-01", "B", "Lone", 5, Decimal(9)), (2024, "2024-01", "A", "Y", 1000, Decimal(1))]
    formulary = spark.createDataFrame([(1, "X", "c"), (2, "Y", "c"), (3, "Z", "other"), (4, "Q", "other"), (5, "Lone", "d"),
                                       (9, "X", "other")], "substance_id long, bnf_chemical_substance string, drug_class string")
    got = {(r.region_name, r.bnf_chemical_substance): r for r in switch_savings(spark.createDataFrame(rows, STAGED), formulary).collect()}
    assert set(got) == {("A", "X"), ("B", "X"), ("A", "Y"), ("B", "Z"), ("B", "Lone")}
    assert got["A", "X"].equivalent_cpi == 2.0
    assert got["A", "X"].saving + got["B", "X"].saving == pytest.approx(0.1 * (140 - 40 * 2.0))
    assert got["A", "Y"].saving == pytest.approx(0.1 * (40 - 20 * 3.5))
    assert got["B", "Z"].saving is None and got["B", "Lone"].saving is None
