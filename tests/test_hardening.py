"""Cases that once lost rows or failed: odd addresses, late files, padded names, chunk borders."""

import numpy as np
from pyspark.sql import functions as F

from rxstat.operators import explore, reports, staging
from rxstat.operators.quantiles import exact_quantiles
from rxstat.sources.landing import _line_blocks
from rxstat.sources.web import page_links
from rxstat.streaming.landing_stream import LANDED_SCHEMA, header_matched, landed_stream


def test_malformed_and_unclosed_links():
    html = '<a href="http://[bad">one</a><a href="/two">two<a href="/three">three</a> rest'
    links = page_links(html, "http://example.org/")
    assert [x[3] for x in links] == [None, "http://example.org/two", "http://example.org/three"]
    assert [x[2] for x in links] == ["one", "two", "three"]


def test_spellings_of_a_region_share_a_column(spark, tmp_path):
    rows = spark.createDataFrame([(2021, "North", "D", 1, 2.0), (2021, " north ", "D", 2, 3.0), (2021, " ", "D", 4, 5.0)],
                                 "year int, region_name string, drug string, items long, cost double")
    table = explore.year_by_region(rows)
    table.write.parquet(str(tmp_path / "out"))
    assert {r.measure: r["North"] for r in table.collect()} == {"cost": 5.0, "items": 3.0}


def test_costs_keep_their_type(spark):
    staged = spark.createDataFrame([("2021-01", 2021, "R", "D", 5, 1.25)],
                                   "year_month string, year int, region_name string, bnf_chemical_substance string, items long, nic double")
    staged = staged.withColumn("nic", F.col("nic").cast("decimal(28,2)"))
    types = dict(reports.monthly_cost_yoy(staged).dtypes) | dict(reports.annual_monthly_cost_range(staged).dtypes)
    assert {types[c] for c in ("current_cost", "prior_year_cost", "cost_change", "min_monthly_cost")} == {"decimal(28,2)"}


def test_quantiles_do_not_depend_on_shared_exchanges(spark):
    values = np.random.default_rng(3).normal(size=20_000)
    df = spark.createDataFrame([("k", float(v)) for v in values], "k string, v double")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        row = exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75], chunks=7).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert np.allclose([row.q0, row.q1, row.q2], np.quantile(values, [0.25, 0.5, 0.75]))


def test_old_files_are_not_passed_over(spark, tmp_path):
    import os

    from rxstat.streaming.landing_stream import LANDED_SCHEMA

    drop, out = tmp_path / "drop", str(tmp_path / "out")
    rows = spark.createDataFrame([], LANDED_SCHEMA)

    def land(name: str, age_days: int) -> None:
        row = {f.name: None for f in LANDED_SCHEMA} | {"path": name, "line_no": 1}
        spark.createDataFrame([row], rows.schema).coalesce(1).write.mode("append").parquet(str(drop))
        for file in drop.glob("part-*"):
            if file.name not in seen:
                seen.add(file.name)
                os.utime(file, (1_700_000_000 - age_days * 86_400,) * 2)

    def run() -> None:
        query = (landed_stream(spark, str(drop)).writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
        query.awaitTermination()

    seen: set[str] = set()
    land("new", 0)
    run()
    land("late", 60)
    run()
    assert {r.path for r in spark.read.parquet(out).collect()} == {"new", "late"}


def test_headers_of_a_batch_are_not_looked_at_in_every_row(spark):
    rows = [("a", 2, "202101", "R", "D", "1", "2", ["ITEMS", "YEAR_MONTH"], 9, None), ("b", 2, "202101", "R", "D", "1", "2", ["COUNT"], 9, None),
            ("c", 2, "202101", "R", "D", "1", "2", ["NIC"], 0, None), ("d", 2, "202101", "R", "D", "1", "2", None, 9, None)]
    matched = header_matched(spark.createDataFrame(rows, LANDED_SCHEMA))
    assert [tuple(r) for r in matched.collect()] == [("a", 2, "202101", None, None, "1", None)]
    assert "array_contains" not in matched._jdf.queryExecution().toString()


def test_distinct_lines_are_counted_in_few_groups(spark):
    lines = spark.range(512, 1024).selectExpr("'a' path", "id line_no")
    got = _line_blocks(lines.union(lines.where("line_no < 700"))).collect()
    assert [(r.path, r.rows, r.lines) for r in got] == [("a", 512 + 188, 512)]


def test_staging_is_audited_in_one_scan(spark, tmp_path):
    rows = [("a", 2, "202101", " NORTH", "D", "1", "2"), ("a", 3, "202101", "North", "D", "1", "2"), ("a", 4, "202102", "North", "D", "1", "2"),
            ("a", 5, "202101", "North", "E", "1", "2"), ("a", 6, "202101", "North", "D", None, "2")]
    spark.createDataFrame(rows, "path string, line_no long, year_month string, region_name string, bnf_chemical_substance string, "
                                "items string, nic string").write.parquet(str(tmp_path / "rows"))
    audit = staging.stage_audit(spark.read.parquet(str(tmp_path / "rows")), spark.createDataFrame([("D",)], "bnf_chemical_substance string"))
    assert audit._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert tuple(audit.first()) == (5, 1, 1, 3, 2, 1)
