"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from goalline.session import local_session

PROJECT_TABLES = (
    "result_rows",
    "api_responses",
    "fixture_sheets",
    "team_aliases",
    "team_cities",
    "model_registry",
    "prediction_log",
    "orders",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="goalline-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, con, sql: str, tol: float = 1e-6):
    """Spark result equals the SQL result as a multiset of rounded rows."""
    cols = spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], cols)
    cur = con.execute(sql)
    exp_cols = [d[0] for d in cur.description]
    assert exp_cols == cols, (exp_cols, cols)
    exp = rows_of([dict(zip(exp_cols, r)) for r in cur.fetchall()], cols)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b, c in zip(g, e, cols):
            if isinstance(a, float) and isinstance(b, float):
                # values were rounded to 6 decimals for sorting; allow one unit of that rounding
                assert abs(a - b) <= tol * max(1.0, abs(b)) + 1.01e-6, (c, g, e)
            else:
                assert _eqv(a, b), (c, g, e)


def _eqv(a, b):
    if a is None or b is None:
        return a is None and b is None
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b
