"""Stream sinks are exactly-once: replaying a micro-batch changes nothing (rows made up for the test)."""

import datetime

from pyspark.sql import functions as F

from rxstat.session import new_run_dir
from rxstat.streaming import landing_stream as ls

HEADER = ["YEAR_MONTH", "REGION_NAME", "BNF_CHEMICAL_SUBSTANCE", "ITEMS", "NIC"]
TS = datetime.datetime(2021, 3, 1, 12, 0)


def _batch(spark, rows):
    return spark.createDataFrame([(p, n, ym, r, s, i, c, HEADER, 100, TS) for p, n, ym, r, s, i, c in rows],
                                 ls.LANDED_SCHEMA)


def _formulary(spark):
    return spark.createDataFrame([("Alpha",), ("Beta",)], "bnf_chemical_substance string")


def _rows(df):
    return sorted(map(tuple, df.collect()))


FIRST = [("f1", 2, "202101", "NORTH", "Alpha", "2", "1.00"), ("f1", 2, "202101", "NORTH", "Alpha", "2", "1.00"),
         ("f1", 3, "202101", "SOUTH", "Beta", "1", "0.50")]
LATE = [("f2", 2, "202101", "north", "Alpha", "3", "2.00"), ("f2", 3, "202102", "NORTH", "Alpha", "1", "1.00")]


def test_running_staging_replay_and_late_rows(spark):
    state = new_run_dir(spark, "test-sink") + "/state"
    sink = ls.RunningStaging(spark, _formulary(spark), state)
    sink(_batch(spark, FIRST), 0)
    sink(_batch(spark, LATE), 1)
    once = _rows(ls.read_running_staged(spark, state))
    sink(_batch(spark, LATE), 1)
    assert _rows(ls.read_running_staged(spark, state)) == once
    got = {(r[1], r[2], r[3]): r[4] for r in once}
    assert got == {("2021-01", "North", "Alpha"): 5, ("2021-01", "South", "Beta"): 1, ("2021-02", "North", "Alpha"): 1}
    totals = {r.year_month: r.total_items for r in ls.read_running_totals(spark, state).collect()}
    assert totals == {"2021-01": 6, "2021-02": 1}


def test_running_staging_empty_start_and_repeated_delivery(spark):
    state = new_run_dir(spark, "test-sink") + "/state"
    sink = ls.RunningStaging(spark, _formulary(spark), state)
    sink(_batch(spark, [("f0", 2, "202101", "NORTH", "Unlisted", "1", "1.00")]), 0)
    sink(_batch(spark, FIRST), 1)
    once = _rows(ls.read_running_staged(spark, state))
    sink(_batch(spark, FIRST + LATE[1:]), 2)
    again = _rows(ls.read_running_staged(spark, state))
    assert len(once) == 2 and [r for r in again if r[1] == "2021-01"] == once
    assert [r[1:5] for r in again if r[1] != "2021-01"] == [("2021-02", "North", "Alpha", 1)]


def test_running_staging_takes_all_parts_of_a_file(spark):
    state = new_run_dir(spark, "test-sink") + "/state"
    sink = ls.RunningStaging(spark, _formulary(spark), state)
    lines = [("f1", n, "202101", "NORTH", "Alpha", "1", "1.00") for n in (2, 3, 4)]
    for batch_id, part in enumerate([lines[:1], lines[1:], lines]):
        sink(_batch(spark, part), batch_id)
    assert [r.total_items for r in ls.read_running_totals(spark, state).collect()] == [3]


def test_daily_ingest_first_write_wins_and_replay(spark):
    state = new_run_dir(spark, "test-ingest") + "/state"
    sink = ls.DailyIngest(spark, _formulary(spark), state)
    sink(_batch(spark, FIRST), 0)
    sink(_batch(spark, LATE), 1)
    once = _rows(ls.read_ingested(spark, state))
    sink(_batch(spark, LATE), 1)
    assert _rows(ls.read_ingested(spark, state)) == once
    got = {(r[1], r[2], r[3]): r[4] for r in once}
    assert got == {("2021-01", "North", "Alpha"): 2, ("2021-01", "South", "Beta"): 1, ("2021-02", "North", "Alpha"): 1}
    runs = {r.batch_id: (r.files_taken, r.keys_inserted) for r in ls.read_ingest_runs(spark, state).collect()}
    assert runs == {0: (1, 2), 1: (1, 1)}


def test_daily_ingest_keeps_the_days_of_one_batch_apart(spark):
    state = new_run_dir(spark, "test-ingest") + "/state"
    later = _batch(spark, LATE).withColumn("arrived_at", F.lit(TS + datetime.timedelta(days=1)))
    ls.DailyIngest(spark, _formulary(spark), state)(_batch(spark, FIRST).union(later), 0)
    got = {(r[1], r[2], r[3]): r[4] for r in _rows(ls.read_ingested(spark, state))}
    assert got == {("2021-01", "North", "Alpha"): 2, ("2021-01", "South", "Beta"): 1, ("2021-02", "North", "Alpha"): 1}
    runs = {r.day.day: (r.files_taken, r.keys_inserted) for r in ls.read_ingest_runs(spark, state).collect()}
    assert runs == {1: (1, 2), 2: (1, 1)}


def test_lines_of_earlier_batches_are_never_broadcast(spark):
    sink = ls.RunningStaging(spark, _formulary(spark), new_run_dir(spark, "test-sink") + "/state")
    sink(_batch(spark, FIRST), 0)
    again = sink._first_deliveries(_batch(spark, FIRST[:1] + LATE), 1)
    assert sorted(r.path for r in again.collect()) == ["f2", "f2"]
    # Only the short list of files that came again may be.
    assert "SortMergeJoin [path" in again._jdf.queryExecution().executedPlan().toString()
