"""Catching up on downloads: each attempt is logged once, also after a stop (made-up attempts)."""

import datetime

from rxstat.operators.downloads import due_attempts
from rxstat.plans.catalog import catch_up
from rxstat.session import new_run_dir
from rxstat.sources.manifest import append_once, start_log
from rxstat.sources.tables import DOWNLOAD_LOG, read_table


def test_due_attempts(spark):
    entries = [(1, "202101"), (2, "202102"), (3, "202102"), (4, "202103"), (5, "202103")]
    resolved = spark.createDataFrame([(p, m, f"https://example.test/{p}", f"PCA_{m}.csv") for p, m in entries],
                                     "pos int, year_month string, download_url string, filename string")
    done = spark.createDataFrame([("202101",)], "year_month string")
    served = spark.createDataFrame([("PCA_202101.csv", 7), ("PCA_202102.csv", 0)], "filename string, file_size_bytes long")
    got = sorted((r.pos, r.file_size_bytes, r.error_message is None) for r in due_attempts(resolved, done, served).collect())
    assert got == [(2, 0, True), (4, None, False), (5, None, False)]


def test_a_stopped_run_completes_the_log_when_retried(spark, odd_root):
    before = read_table(spark, odd_root, DOWNLOAD_LOG)
    logs = {}
    for stopped in (False, True):
        path = new_run_dir(spark, "test-log") + "/download_log"
        start_log(before, path)
        if stopped:
            # The first try got as far as a few attempts.
            first = logs[False].where("run is not null").orderBy("pos").limit(5)
            append_once(first.select("pos", "year_month", "source_url", "file_size_bytes", "error_message", "downloaded_at"),
                        path, datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC).isoformat())
        catch_up(spark, odd_root, path)
        catch_up(spark, odd_root, path)
        logs[stopped] = spark.read.parquet(path)
    whole, retried = (sorted(map(str, logs[s].collect())) for s in (False, True))
    assert whole == retried and len(whole) > before.count()
    assert logs[True].where("run is null").count() == before.count()
