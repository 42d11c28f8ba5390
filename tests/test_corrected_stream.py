"""A corrected delivery replaces the earlier one (deliveries made up for the test)."""

import datetime
import glob
import tempfile

from rxstat.sources.landing import REQUIRED_HEADER
from rxstat.streaming.corrected_stream import CorrectedStaging, _write, read_corrected, run_corrected_staging
from rxstat.streaming.landing_stream import LANDED_SCHEMA


def _delivery(spark, path, day, lines):
    when = datetime.datetime(2024, 1, day)
    rows = [(path, i, *line, REQUIRED_HEADER, 9, when) for i, line in enumerate([(None,) * 5, *lines], 1)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_corrections_replace_and_withdraw(spark):
    state, drop = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="drop-")
    formulary = spark.createDataFrame([("Alpha",), ("Beta",)], "bnf_chemical_substance string")
    north = ("202101", "NORTH", "Alpha", "3", "1.5")
    deliveries = [_delivery(spark, "a", 1, [north, ("202012", "north", "Beta", "1", "1")]),
                  _delivery(spark, "b", 2, [north, ("202101", "SOUTH", "Beta", "2", "2")]),
                  _delivery(spark, "a", 3, [("202101", "NORTH", "Alpha", "7", "1.5")]),
                  _delivery(spark, "b", 4, [])]
    expected = [{("2021-01", "North", 3), ("2020-12", "North", 1)},
                {("2021-01", "North", 6), ("2020-12", "North", 1), ("2021-01", "South", 2)},
                {("2021-01", "North", 10), ("2021-01", "South", 2)}, {("2021-01", "North", 7)}]

    def staged(folder):
        return {(r.year_month, r.region_name, r["items"]) for r in read_corrected(spark, folder).collect()}

    sink = CorrectedStaging(spark, formulary, state)
    for batch, (rows, wanted) in enumerate(zip(deliveries, expected)):
        for _ in range(2):  # The second time, the batch runs again as after a failure.
            sink(rows.union(rows), batch)
            assert staged(state) == wanted
    for rows, wanted in zip(deliveries, expected):
        rows.coalesce(1).write.mode("append").parquet(drop)
        run_corrected_staging(spark, drop, formulary, f"{state}/stream", 1)
        assert staged(f"{state}/stream") == wanted


def test_each_part_is_written_as_one_file(spark):
    folder = tempfile.mkdtemp(prefix="parts-")
    _write(spark.range(400).repartition(8).selectExpr("id", "id % 5 as month", "1 as batch_id"), folder, "month", "batch_id")
    assert len(glob.glob(f"{folder}/month=*/batch_id=1/part-*")) == 5
    assert spark.read.parquet(folder).count() == 400
