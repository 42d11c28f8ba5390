"""Landing files: header-aware combine and the per-file audit.

Each landing file is a monthly CSV whose header may reorder columns, add
``ACTUAL_COST``, omit ``NIC``, use an old layout with none of the required
columns, or be empty.  Raw rows are matched to columns by each file's own
header names; a required column missing from a file's header reads as
NULL.  Files that are empty or carry none of the required columns are not
read at all.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxstat.functions.joins import broadcast_if_small
from rxstat.functions.text import REQUIRED_FIELDS
from rxstat.session import checkpointed

# Header names of the required columns, in reporting order.
REQUIRED_HEADER = ["YEAR_MONTH", "REGION_NAME", "BNF_CHEMICAL_SUBSTANCE", "ITEMS", "NIC"]


def _required_array():
    return F.array(*[F.lit(n) for n in REQUIRED_HEADER])


def file_month(path: F.Column) -> F.Column:
    """Month of a landing file from its base name ``PCA_YYYYMM.csv``."""
    base = F.element_at(F.split(path, "/"), -1)
    return F.regexp_replace(F.regexp_replace(base, r"^PCA_", ""), r"\.csv$", "")


def is_readable(landing_files: DataFrame) -> F.Column:
    """A file is read when it has bytes and names at least one required column."""
    return (F.col("size_bytes") > 0) & F.arrays_overlap(F.col("header"), _required_array())


def readable_files(landing_files: DataFrame) -> DataFrame:
    """Path and header of every landing file that is read."""
    return landing_files.where(is_readable(landing_files)).select("path", "header")


def landing_rows(raw_rows: DataFrame, landing_files: DataFrame,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows of readable files, required fields taken by header name.

    Copies (equal ``path`` and ``line_no``) are still present; callers remove
    them with :func:`dedupe_lines` before they filter or clean rows.
    The file list is joined without a hint: Spark broadcasts it when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles otherwise.
    """
    # Headers are looked at once per file; a look at every row's header makes the rows' code so long that
    # the JVM does not compile it.
    files = readable_files(landing_files).select(
        "path", *[F.array_contains("header", header).alias(f"_has_{name}")
                  for name, header in zip(REQUIRED_FIELDS, REQUIRED_HEADER)])
    rows = raw_rows.select("path", "line_no", *REQUIRED_FIELDS, *extra)
    joined = rows.join(files, "path", "inner")
    fields = [F.when(F.col(f"_has_{name}"), F.col(name)).alias(name) for name in REQUIRED_FIELDS]
    return joined.select("path", "line_no", *fields, *extra)


def _line_blocks(rows: DataFrame) -> DataFrame:
    """Rows and distinct lines per ``path`` and block of 512 line numbers.

    Each block keeps its line numbers as the bits of eight numbers, so counting distinct lines shuffles a
    row for every 512 lines and holds no set of lines.
    """
    word, bit = F.shiftright("line_no", 6).bitwiseAND(7), F.expr("shiftleft(1L, int(line_no & 63))")
    blocks = rows.groupBy("path", F.shiftright("line_no", 9).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.bit_or(F.when(word == i, bit)).alias(f"_bits{i}") for i in range(8)])
    lines = reduce(add, [F.coalesce(F.bit_count(f"_bits{i}"), F.lit(0)) for i in range(8)])
    return blocks.select("path", "block", "rows", lines.cast("long").alias("lines"))


def dedupe_lines(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Count a line of a file listed twice only once.

    Copies of a line are identical in every column, so ``distinct`` over the projected columns removes
    them.  Only files that hold copies take part in it: a first look at the line numbers finds these, and
    the rows of all other files are passed on without a shuffle.  With ``keys``, copies need to be equal
    in these columns only.
    """
    copied = checkpointed(_line_blocks(rows).where("rows > lines").select("path").distinct())
    if copied.isEmpty():
        return rows
    copied = broadcast_if_small(copied)
    return rows.join(copied, "path", "left_anti").select(*rows.columns).union(
        rows.join(copied, "path", "left_semi").select(*rows.columns).dropDuplicates(keys))


def combine_landing_files(raw_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """One row per distinct (path, line_no) of readable files, field text as written."""
    return dedupe_lines(landing_rows(raw_rows, landing_files))


def audit_landing_files(raw_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per landing file: month, read or failed, data rows and missing required columns."""
    readable = is_readable(landing_files)
    files = landing_files.select(
        "path",
        file_month(F.col("path")).alias("year_month"),
        F.when(readable, "read").otherwise("failed").alias("status"),
        F.array_except(_required_array(), F.col("header")).alias("missing_columns"),
    )
    counts = _line_blocks(raw_rows).groupBy("path").agg(F.sum("lines").alias("lines"))
    return (files.join(counts, "path", "left")
            .select("path", "year_month", "status",
                    F.when(F.col("status") == "read", F.coalesce(F.col("lines"), F.lit(0)))
                     .otherwise(F.lit(0)).cast("bigint").alias("row_count"),
                    "missing_columns"))
