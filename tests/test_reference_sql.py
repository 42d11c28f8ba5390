"""Every job that has reference SQL returns the same rows as that SQL in DuckDB.

The jobs run on Spark; the SQL runs in DuckDB over the same Parquet tables.
Both the regular sample and the small table set with nulls, repeated rows
and repeated keys are checked.
"""

import importlib

import pytest

from tests.compare import assert_same_rows, data_dir, duck

MODULES = ["inputs", "profile", "reports", "explore", "kpis", "forecasts", "star", "causes", "catalog", "forecasting", "prices"]


def _cases():
    for mod in MODULES:
        try:
            m = importlib.import_module(f"rxstat.plans.{mod}")
        except ImportError:
            continue
        for attr in sorted(dir(m)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(m, name, None)):
                    yield pytest.param(m, name, attr, id=f"{mod}.{name}")


CASES = list(_cases())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(data_dir(scale))


@pytest.mark.parametrize("module,name,attr", CASES)
def test_job_matches_reference_sql(spark, scale, con, module, name, attr):
    df = getattr(module, name)(spark, data_dir(scale))
    assert_same_rows(df, con, getattr(module, attr))
