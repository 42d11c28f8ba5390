"""Download-log appends and row slicing (attempts made up for the test)."""

import datetime
from decimal import Decimal

from rxstat.operators.catalog import completed_months
from rxstat.operators.reports import slice_by
from rxstat.session import new_run_dir
from rxstat.sources.manifest import MANIFEST_SCHEMA, append_attempts


def test_append_attempts_then_completed_months(spark):
    log = new_run_dir(spark, "test-log") + "/download_log"
    ts = datetime.datetime(2021, 3, 5, 20, 8)
    results = spark.createDataFrame([
        (ts, "202101", "https://example.test/a", 5457, None),
        (ts, "202102", "https://example.test/b", 10, "Read timed out"),
    ], "downloaded_at timestamp_ntz, year_month string, source_url string, file_size_bytes long, error_message string")
    append_attempts(results, log)
    append_attempts(results.where("year_month = '202101'"), log)
    stored = spark.read.parquet(log)
    assert [f.name for f in stored.schema] == [f.name for f in MANIFEST_SCHEMA]
    rows = sorted((r.year_month, r.status, r.file_size_bytes, r.filename) for r in stored.collect())
    assert rows == [("202101", "success", 5457, "PCA_202101.csv"), ("202101", "success", 5457, "PCA_202101.csv"),
                    ("202102", "failed", None, "PCA_202102.csv")]
    assert {r.year_month for r in completed_months(stored).collect()} == {"202101"}


def test_slice_by(spark):
    df = spark.createDataFrame([(2021, "A", "X", Decimal("1")), (2022, "B", None, Decimal("2")),
                                (2023, "A", "Y", Decimal("3"))], "year int, region_name string, drug string, nic decimal(5,0)")
    assert slice_by(df, region_name="A", year=[2021, 2022]).count() == 1
    assert slice_by(df, drug=...).count() == 2
