"""Cost causes, corrections, completeness, first loads and forecast tables on small made-up rows."""

from datetime import date, datetime

import pytest

from rxstat.operators import causes, forecasting, kpis, star

STAGED = "year int, year_month string, region_name string, bnf_chemical_substance string, items long, nic decimal(18,2)"


def staged(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([(int(m[:4]), m, r, s, i, Decimal(str(n))) for m, r, s, i, n in rows], STAGED)


@pytest.fixture(scope="module")
def rows(spark):
    return staged(spark, [("2021-01", "", "A", 10, 20), ("2021-01", "N", "B", 30, 30), ("2022-01", "N", "A", 20, 60),
                          ("2022-02", "N", "C", 5, 50), ("2024-01", "Z", "C", 0, 7)])


def test_effects_add_up_to_the_cost_change(rows):
    found = {(r.year, r.bnf_chemical_substance): r for r in causes.cost_change_drivers(rows).collect()}
    assert set(found) == {(2022, "A"), (2022, "B"), (2022, "C")}
    for r in found.values():
        assert r.volume_effect + r.mix_effect + r.price_effect == pytest.approx(float(r.cost_change))
    a = found[2022, "A"]
    assert (a.volume_effect, a.mix_effect, a.price_effect) == pytest.approx((-7.5, 27.5, 20))
    assert found[2022, "C"].mix_effect == 50


def test_region_gap(rows):
    found = {r.region_name: r for r in causes.region_cost_gap_causes(rows).collect()}
    assert found["Z"].cpi is None and found["Z"].mix_effect is None
    assert found[""].expected_cpi == pytest.approx(80 / 30)
    assert found[""].national_cpi == found["Z"].national_cpi == pytest.approx(167 / 65)


def test_matrix_has_all_months_and_items(rows):
    found = {r.month: r for r in kpis.month_year_matrix(rows).collect()}
    assert sorted(found) == list(range(1, 13)) and found[12].items_all is None
    assert (found[1].month_name, found[1].items_2021, found[1].items_2023, found[1].items_2024) == ("January", 40, None, 0)
    assert sum(r.items_all or 0 for r in found.values()) == 65


def test_stored_facts_that_changed(spark, rows):
    stored = spark.createDataFrame(
        [(2, "2021-01", "", "A", 99, 1.0), (1, "2021-01", "", "A", 10, 20.0), (3, "2021-01", "N", "B", 31, 30.0),
         (4, "2020-01", "N", "B", 4, 5.0)],
        "prescription_id long, year_month string, region_name string, bnf_chemical_substance string, items long, nic double"
    ).selectExpr("* EXCEPT (nic)", "CAST(nic AS decimal(12,2)) AS nic")
    found = {(r.year_month, r.bnf_chemical_substance): r for r in causes.reconcile_facts(stored, rows).collect()}
    assert {k: r.status for k, r in found.items()} == {
        ("2021-01", "B"): "changed", ("2020-01", "B"): "gone", ("2022-01", "A"): "new", ("2022-02", "C"): "new", ("2024-01", "C"): "new"}
    assert sum(r.items_change for r in found.values()) == 65 - 45


def test_completeness_grows_to_all(spark):
    raw = spark.createDataFrame([("a", 1, "202101", "N", "A", "3", "1.5"), ("a", 1, "202101", "N", "A", "3", "1.5"),
                                 ("b", 1, "202101", "N", "A", "1", "0.5"), ("b", 2, "202101", "N", "other", "9", "9")],
                                "path string, line_no long, year_month string, region_name string, bnf_chemical_substance string, items string, nic string")
    files = spark.createDataFrame([("a", datetime(2021, 2, 2)), ("b", datetime(2021, 3, 5)), ("b", datetime(2021, 3, 5))],
                                  "path string, arrived_at timestamp")
    listed = spark.createDataFrame([("A",)], "bnf_chemical_substance string")
    found = sorted(causes.month_completeness(raw, files, listed).collect(), key=lambda r: r.arrived_on)
    assert [(r.arrived_on, r.days_after_month_end, r.items, r.items_pct, r.nic_pct) for r in found] == [
        (date(2021, 2, 2), 2, 3, 75, 75), (date(2021, 3, 5), 33, 4, 100, 100)]


def test_first_load_and_its_repetition(spark, rows, tmp_path):
    store = str(tmp_path / "store")
    star.create_store(spark, store)
    assert star.load_star(spark, rows, store).facts_inserted == 5
    before = sorted(star.read_full_fact(spark, store).collect())
    again = star.load_star(spark, rows, store)
    assert (again.facts_inserted, again.facts_skipped, again.staged_unresolved) == (0, 5, 0)
    assert sorted(star.read_full_fact(spark, store).collect()) == before
    assert len({r.prescription_id for r in before}) == 5 and min(r.prescription_id for r in before) > 0


def test_each_series_has_its_own_horizon(spark, rows):
    keys = ("region_name", "bnf_chemical_substance")
    fitted = forecasting.fit_forecast(forecasting.monthly_series(rows, keys), keys, clip=False)
    table = forecasting.series_forecast_table(fitted, keys).collect()
    assert len(table) == 5 * 13 and sum(r.is_forecast for r in table) == 5 * 12
    assert all(r.cpi_forecast is None for r in table if r.region_name == "Z")
    assert all(r.items_lower <= r.items_forecast for r in table)
    assert max(r.year_month for r in table if r.region_name == "") == "2022-01"


def test_scores_of_a_stored_forecast(spark, rows):
    stored = spark.createDataFrame(
        [(2, "2022-01", True, *[1.0] * 9), (1, "2022-01", True, 30.0, 10.0, 40.0, 60.0, 60.0, 60.0, 3.0, 4.0, 5.0),
         (3, "2021-01", False, *[1.0] * 9), (4, "2023-01", True, *[1.0] * 9)],
        "forecast_id long, year_month string, is_forecast boolean, " + ", ".join(
            f"{m}_{c} double" for m in ("items", "nic", "cpi") for c in ("forecast", "lower", "upper")))
    found = {(r.measure, r.year_month): r for r in forecasting.score_forecast(stored, forecasting.monthly_series(rows)).collect()}
    assert len(found) == 6
    assert found["items", "2022-01"].pct_error == found["items", "ALL"].pct_error == 50
    assert [found[m, "ALL"].within_pct for m in ("items", "nic", "cpi")] == [100, 100, 0]
