"""Staging rules on small hand-built landing rows (made up for the tests)."""

from decimal import Decimal

import pytest
from pyspark.sql import Row

from rxstat.operators import staging
from rxstat.sources import landing

RAW_COLS = "path string, line_no bigint, year_month string, region_name string, " \
           "bnf_chemical_substance string, items string, nic string"


def _rows(spark, data):
    return spark.createDataFrame(data, RAW_COLS)


def _formulary(spark, names):
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "substance_id long, bnf_chemical_substance string")


DIRTY = [
    ("f1", 2, "202101", "NORTH WEST", "Alpha", "10", "25.50"),
    ("f1", 3, "202101", " north west", "Alpha\t", "5", "4.50"),
    ("f1", 4, "202101", "NORTH WEST", "alpha", "1", "1.00"),
    ("f1", 5, "202101", "NORTH WEST", "Gamma", "1", "1.00"),
    ("f1", 6, "202101", "NA", "Alpha", "1", "1.00"),
    ("f1", 7, None, "LONDON", "Alpha", "1", "1.00"),
    ("f1", 8, "202102", "LONDON", "Beta", "3", None),
    ("f1", 9, "202102", "LONDON", "Beta", "0", "2.00"),
    ("f1", 10, "202201", "STOKE-ON-TRENT", "Beta", "2.0", "0.125"),
    ("f1", 10, "202201", "STOKE-ON-TRENT", "Beta", "2.0", "0.125"),
    ("f1", 11, "202201", " KING'S LYNN ", "Beta", "3", "1.00"),
    ("f1", 12, "202201", " ", "Beta", "1", "1.00"),
]


def test_stage_dirty_rows(spark):
    staged = staging.stage(_rows(spark, DIRTY), _formulary(spark, ["Alpha", "Beta"]))
    got = {(r.year, r.year_month, r.region_name, r.bnf_chemical_substance): (r.items, r.nic)
           for r in staged.collect()}
    assert got == {
        (2021, "2021-01", "North West", "Alpha"): (15, Decimal("30.00")),
        (2021, "2021-02", "London", "Beta"): (0, Decimal("2.00")),
        (2022, "2022-01", "Stoke-On-Trent", "Beta"): (2, Decimal("0.12")),
        (2022, "2022-01", "King'S Lynn", "Beta"): (3, Decimal("1.00")),
        (2022, "2022-01", "", "Beta"): (1, Decimal("1.00")),
    }
    assert [f.dataType.simpleString() for f in staged.schema] == [
        "int", "string", "string", "string", "bigint", "decimal(18,2)"]


def test_stage_audit_and_rejects_agree(spark):
    rows, formulary = _rows(spark, DIRTY), _formulary(spark, ["Alpha", "Beta"])
    audit = staging.stage_audit(rows, formulary).first()
    assert (audit.rows_loaded, audit.rows_dropped, audit.rows_filtered, audit.rows_kept) == (11, 3, 2, 6)
    assert audit.staged_rows == 5 and audit.distinct_drugs == 2
    rejects = {(r.line_no, r.reason, tuple(r.missing_columns))
               for r in staging.staging_rejects(rows, formulary).collect()}
    assert rejects == {(4, "not_listed", ()), (5, "not_listed", ()), (6, "missing", ("region_name",)),
                       (7, "missing", ("year_month",)), (8, "missing", ("nic",))}


def test_items_sum_then_truncate(spark):
    data = [("f", 2, "202101", "A", "X", "1.6", "1"), ("f", 3, "202101", "A", "X", "1.6", "1")]
    r = staging.stage(_rows(spark, data), _formulary(spark, ["X"])).first()
    assert r.items == 3


def test_non_numeric_items_fail(spark):
    data = [("f", 2, "202101", "A", "X", "twelve", "1.00")]
    with pytest.raises(Exception):
        staging.stage(_rows(spark, data), _formulary(spark, ["X"])).collect()


def test_malformed_month_fails(spark):
    data = [("f", 2, "2021-1", "A", "X", "1", "1.00")]
    with pytest.raises(Exception):
        staging.stage(_rows(spark, data), _formulary(spark, ["X"])).collect()


def test_explore_rows_keep_text_as_written(spark):
    data = [("f", 2, "202101", "A", "X", "1", "2.5"), ("f", 3, "202101", " A", "X", "NA", "1.5"),
            ("f", 4, "202101", "A", "X ", "1", "1"), ("f", 5, "202101", "A", "X", "2", None)]
    got = {(r.region_name, r.bnf_chemical_substance): (r.items, r.cost)
           for r in staging.explore_rows(_rows(spark, data), _formulary(spark, ["X"])).collect()}
    assert got == {("A", "X"): (3, 2.5), (" A", "X"): (0, 1.5)}


def test_combine_by_header_names(spark):
    raw = spark.createDataFrame([
        Row(path="a/PCA_202101.csv", line_no=2, year_month="202101", region_name="R", bnf_chemical_substance="X",
            items="1", nic="2"),
        Row(path="b/PCA_202102.csv", line_no=2, year_month="202102", region_name="R", bnf_chemical_substance="X",
            items="1", nic="stray"),
        Row(path="c/PCA_202103.csv", line_no=2, year_month=None, region_name=None, bnf_chemical_substance=None,
            items=None, nic=None),
        Row(path="a/PCA_202101.csv", line_no=2, year_month="202101", region_name="R", bnf_chemical_substance="X",
            items="1", nic="2"),
    ])
    files = spark.createDataFrame([
        ("a/PCA_202101.csv", ["NIC", "ITEMS", "YEAR_MONTH", "REGION_NAME", "BNF_CHEMICAL_SUBSTANCE"], 10),
        ("b/PCA_202102.csv", ["YEAR_MONTH", "REGION_NAME", "BNF_CHEMICAL_SUBSTANCE", "ITEMS"], 10),
        ("c/PCA_202103.csv", ["PERIOD", "AREA", "DRUG", "COUNT", "COST"], 10),
        ("d/PCA_202104.csv", [], 0),
    ], "path string, header array<string>, size_bytes long")
    combined = landing.combine_landing_files(raw, files).orderBy("path").collect()
    assert [(r.path, r.nic) for r in combined] == [("a/PCA_202101.csv", "2"), ("b/PCA_202102.csv", None)]
    audit = {r.path: (r.year_month, r.status, r.row_count, list(r.missing_columns))
             for r in landing.audit_landing_files(raw, files).collect()}
    assert audit["a/PCA_202101.csv"] == ("202101", "read", 1, [])
    assert audit["b/PCA_202102.csv"] == ("202102", "read", 1, ["NIC"])
    assert audit["c/PCA_202103.csv"][1:3] == ("failed", 0)
    assert audit["d/PCA_202104.csv"] == ("202104", "failed", 0,
                                         ["YEAR_MONTH", "REGION_NAME", "BNF_CHEMICAL_SUBSTANCE", "ITEMS", "NIC"])


def test_staging_does_not_depend_on_partitioning(spark, root):
    from rxstat.plans.inputs import landing_rows
    from rxstat.sources.tables import read_table
    rows = landing_rows(spark, root)
    formulary = read_table(spark, root, "formulary")
    a = set(map(tuple, staging.stage(rows, formulary).collect()))
    b = set(map(tuple, staging.stage(rows.repartition(3, "line_no"), formulary).collect()))
    assert a == b


def test_only_files_with_copies_are_shuffled_to_remove_them(spark):
    from rxstat.sources.landing import dedupe_lines
    lines = [("a", n, "x") for n in (-1, 0, 63, 64, 2**40)]
    once = spark.createDataFrame(lines, "path string, line_no long, items string")
    assert "Exchange" not in dedupe_lines(once)._jdf.queryExecution().executedPlan().toString()
    twice = once.union(spark.createDataFrame([("b", 64, "y")] * 3 + [("b", 65, "y")], once.schema))
    assert sorted(map(tuple, dedupe_lines(twice).collect())) == lines + [("b", 64, "y"), ("b", 65, "y")]
