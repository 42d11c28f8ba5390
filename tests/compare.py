"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["pca_rows", "landing_files", "formulary", "download_log", "web_pages",
          "dim_date", "dim_region", "dim_drug", "fact_prescription", "forecast_store"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float))
                 else (2, v) for v in row)


def rows_of(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel=1e-9, abs_tol=1e-6):
    got_cols = spark_df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    assert got_cols == want_cols, (got_cols, want_cols)
    want = rows_of(res.fetchall())
    got = rows_of([tuple(r) for r in spark_df.collect()])
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not all(same(x, y, rel, abs_tol) for x, y in zip(g, w))]
    assert not bad, bad[:5]
