"""Report, exploration and dashboard operators on small hand-built staged rows."""

from decimal import Decimal

from rxstat.operators import explore, kpis, reports

STAGED = "year int, year_month string, region_name string, bnf_chemical_substance string, items bigint, nic decimal(18,2)"
EXPLORE = "year int, year_month string, region_name string, bnf_chemical_substance string, items bigint, cost double"


def test_prior_year_uses_calendar_not_neighbour(spark):
    staged = spark.createDataFrame([
        (2021, "2021-01", "R", "X", 1, Decimal("10.00")), (2021, "2021-03", "R", "X", 1, Decimal("20.00")),
        (2022, "2022-02", "R", "X", 1, Decimal("30.00")), (2022, "2022-03", "R", "X", 1, Decimal("25.00"))], STAGED)
    got = {r.year_month: (r.prior_year_cost, r.pct_change) for r in reports.monthly_cost_yoy(staged).collect()}
    assert got["2022-02"] == (None, None)
    assert got["2022-03"] == (Decimal("20.00"), 25.0)


def test_region_change_absent_base_year(spark):
    staged = spark.createDataFrame([
        (2021, "2021-01", "A", "X", 10, Decimal("10.00")), (2025, "2025-01", "A", "X", 15, Decimal("5.00")),
        (2025, "2025-01", "B", "X", 4, Decimal("4.00"))], STAGED)
    got = {r.region_name: r for r in reports.region_change(staged, 2021, 2025).collect()}
    assert (got["A"].items_pct_change, got["A"].cost_pct_change) == (50.0, -50.0)
    assert (got["B"].items_2021, got["B"].items_pct_change) == (0, None)


def test_unknown_drug_summary_is_one_null_row(spark):
    staged = spark.createDataFrame([(2021, "2021-01", "A", "X", 10, Decimal("10.00"))], STAGED)
    rows = reports.drug_summary(staged, "Nope").collect()
    assert len(rows) == 1 and rows[0].bnf_chemical_substance is None and rows[0].total_items is None


def test_shares_sum_to_100(spark, root):
    from rxstat.plans.inputs import staged_rows
    from pyspark.sql import functions as F
    shares = reports.drug_shares(staged_rows(spark, root))
    total = shares.agg(F.sum("pct_of_total_items")).first()[0]
    assert abs(total - 100) < 0.5


def test_weighted_and_unweighted_unit_cost(spark):
    rows = spark.createDataFrame([(2021, "2021-01", "A", "X", 1, 10.0), (2021, "2021-01", "B", "X", 9, 9.0)], EXPLORE)
    assert explore.drug_mean_unit_cost(rows, "X").first().mean_cost_item == 5.5
    assert abs(explore.drug_volume_vs_price(rows, "X").first().mean_cost_item - 1.9) < 1e-12


def test_quartiles_and_whiskers(spark):
    rows = spark.createDataFrame([(2021, f"2021-0{i + 1}", "A", "X", 1, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])],
                                 EXPLORE)
    r = explore.annual_cost_distribution(rows).first()
    assert (r.q1_cost, r.median_cost, r.q3_cost) == (1.75, 2.5, 4.75)
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 3.0, 1)


def test_histogram_constant_and_empty_bins(spark):
    values = spark.createDataFrame([(2.0,), (2.0,)], "value double")
    bins = explore.histogram(values, "value", 20).orderBy("bin").collect()
    assert len(bins) == 20 and sum(b["count"] for b in bins) == 2
    assert bins[0].lower == 1.5 and bins[-1].upper == 2.5 and bins[10]["count"] == 2
    spread = spark.createDataFrame([(0.0,), (10.0,), (5.0,)], "value double")
    got = {b.bin: b["count"] for b in explore.histogram(spread, "value", 20).collect()}
    assert got[1] == 1 and got[11] == 1 and got[20] == 1 and sum(got.values()) == 3
    empty = spark.createDataFrame([], "value double")
    assert explore.histogram(empty, "value", 20).count() == 0


def test_region_extremes_ties_and_zero_items(spark):
    rows = spark.createDataFrame([
        (2021, "2021-01", "B", "X", 2, 4.0), (2021, "2021-01", "A", "X", 1, 2.0),
        (2021, "2021-01", "C", "X", 0, 9.0)], EXPLORE)
    r = explore.drug_region_extremes(rows, "X").first()
    assert (r.highest_cpi_region, r.lowest_cpi_region) == ("A", "A")
    assert (r.highest_spending_region, r.lowest_spending_region) == ("C", "A")
    assert explore.drug_region_extremes(rows, "Y").count() == 0


def test_drill_down_levels(spark):
    staged = spark.createDataFrame([
        (2021, "2021-01", "A", "X", 1, Decimal("1.00")), (2021, "2021-02", "A", "X", 2, Decimal("2.00")),
        (2021, "2021-01", "B", "Y", 3, Decimal("3.00"))], STAGED)
    levels = {}
    for r in kpis.drill_down(staged).collect():
        levels.setdefault(r.level, []).append(r)
    assert {k: len(v) for k, v in levels.items()} == {0: 1, 1: 2, 2: 2, 3: 2, 4: 3}
    assert levels[0][0]["items"] == 6


def test_rolling_mean_gap_shortens_window(spark):
    staged = spark.createDataFrame([
        (2021, "2021-01", "A", "X", 3, Decimal("1")), (2021, "2021-02", "A", "X", 6, Decimal("1")),
        (2021, "2021-04", "A", "X", 9, Decimal("1"))], STAGED)
    got = {r.year_month: r.rolling_3m_items for r in kpis.rolling_mean_items(staged).collect()}
    assert got == {"2021-01": 3.0, "2021-02": 4.5, "2021-04": 7.5}


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    from rxstat.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(3)
    vals = [("a", float(v)) for v in rng.integers(0, 50, 301)] + [("b", float(v)) for v in rng.normal(0, 1, 40)]
    vals += [("c", 7.0), ("d", None)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.99], chunks=5).collect()}
    for g in ["a", "b", "c"]:
        xs = np.array([v for k, v in vals if k == g and v is not None])
        want = np.quantile(xs, [0.25, 0.5, 0.99])
        assert np.allclose(got[g], want), (g, got[g], want)
    assert "d" not in got
