"""Star-schema loads are idempotent; replace mode corrects values; constraint checks find violations."""

from decimal import Decimal

from rxstat.operators import star
from rxstat.session import new_run_dir

STAGED = "year int, year_month string, region_name string, bnf_chemical_substance string, items bigint, nic decimal(18,2)"


def _store(spark):
    tables = {
        "dim_date": spark.createDataFrame([(1, "2021-01", 2021, 1, "January")],
                                          "date_id long, year_month string, year int, month int, month_name string"),
        "dim_region": spark.createDataFrame([(1, "London")], "region_id long, region_name string"),
        "dim_drug": spark.createDataFrame([(1, "Alpha")], "drug_id long, bnf_chemical_substance string"),
        "fact_prescription": spark.createDataFrame([(1, 1, 1, 1, 10, Decimal("5.00"))],
                                                   "prescription_id long, date_id long, region_id long, drug_id long, "
                                                   "items long, nic decimal(12,2)"),
    }
    store = new_run_dir(spark, "test-star") + "/store"
    star.init_store(tables, store)
    return store


def _staged(spark):
    return spark.createDataFrame([
        (2021, "2021-01", "London", "Alpha", 99, Decimal("9.99")),
        (2021, "2021-02", "London", "Alpha", 7, Decimal("7.00")),
        (2021, "2021-02", "Leeds", "Beta", 3, Decimal("3.00"))], STAGED)


def _facts(spark, store):
    return {(r.year_month, r.region_name, r.bnf_chemical_substance): (r.date_id, r.region_id, r.drug_id, r["items"],
                                                                      r.nic)
            for r in star.read_fact_by_key(spark, store).collect()}


def test_insert_mode_first_write_wins_and_is_idempotent(spark):
    store = _store(spark)
    report = star.load_star(spark, _staged(spark), store, "insert")
    assert (report.new_dates, report.new_regions, report.new_drugs) == (1, 1, 1)
    assert (report.facts_inserted, report.facts_skipped, report.staged_unresolved) == (2, 1, 0)
    first = _facts(spark, store)
    assert first[("2021-01", "London", "Alpha")] == (1, 1, 1, 10, Decimal("5.00"))
    assert first[("2021-02", "Leeds", "Beta")][:3] == (2, 2, 2)
    again = star.load_star(spark, _staged(spark), store, "insert")
    assert again.facts_inserted == 0 and again.new_dates == 0
    assert _facts(spark, store) == first
    ids = [r.prescription_id for r in star.read_store(spark, store, "fact_prescription").collect()]
    assert len(ids) == len(set(ids)) == 3 and min(ids) == 1


def test_replace_mode_updates_values_and_keeps_ids(spark):
    store = _store(spark)
    report = star.load_star(spark, _staged(spark), store, "replace")
    assert report.facts_replaced == 1 and report.facts_inserted == 2
    first = _facts(spark, store)
    assert first[("2021-01", "London", "Alpha")] == (1, 1, 1, 99, Decimal("9.99"))
    star.load_star(spark, _staged(spark), store, "replace")
    assert _facts(spark, store) == first
    ids = star.read_store(spark, store, "fact_prescription").where("date_id = 1").first().prescription_id
    assert ids == 1


def test_check_constraints_finds_each_rule(spark):
    # Made-up store with planted violations.
    tables = {
        "dim_date": spark.createDataFrame([(1, "2021-01", 2021, 1, "January"), (1, "2021-01x", 2021, 1, None)],
                                          "date_id long, year_month string, year int, month int, month_name string"),
        "dim_region": spark.createDataFrame([(1, "London"), (2, "London")], "region_id long, region_name string"),
        "dim_drug": spark.createDataFrame([(1, "A" * 201)], "drug_id long, bnf_chemical_substance string"),
        "fact_prescription": spark.createDataFrame(
            [(1, 1, 1, 1, 1, Decimal("1")), (2, 1, 1, 1, 1, Decimal("1")), (3, 1, 9, 1, 1, Decimal("1"))],
            "prescription_id long, date_id long, region_id long, drug_id long, items long, nic decimal(12,2)"),
        "forecast_store": spark.createDataFrame([(None, "2026-01")], "forecast_id long, year_month string"),
    }
    got = {(r.table_name, r.rule, r.column_name, r.key_value): r.rows
           for r in star.check_constraints(tables).collect()}
    assert got[("dim_date", "primary_key", "date_id", "1")] == 2
    assert got[("dim_region", "unique", "region_name", "London")] == 2
    assert got[("fact_prescription", "unique", "date_id,region_id,drug_id", "1,1,1")] == 2
    assert got[("fact_prescription", "foreign_key", "region_id", "9")] == 1
    assert got[("dim_date", "not_null", "month_name", None)] == 1
    assert got[("dim_date", "length", "year_month", "2021-01x")] == 1
    assert got[("dim_drug", "length", "bnf_chemical_substance", "A" * 201)] == 1
    assert got[("forecast_store", "primary_key", "forecast_id", None)] == 1


def test_clean_stored_tables_have_no_violations(spark, root):
    from rxstat.plans.star import check_constraints
    assert check_constraints(spark, root).count() == 0
