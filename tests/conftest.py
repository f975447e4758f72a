"""Shared fixtures: one local Spark session, the table folders, and a keyed
comparison of a Spark result with the same result stated in SQL on DuckDB."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pandas as pd
import pytest

from credora.session import local_session

TABLES = ["accounts", "account_sheet", "score_requests", "model_scores", "feature_dictionary"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, app="credora-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="credora-test-")
        s.conf.set("spark.checkpoint.dir", path)
        s.sparkContext.setCheckpointDir(path)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, date) and not isinstance(v, datetime):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_by_key(pdf: pd.DataFrame, key: list[str]) -> dict:
    out = {}
    for rec in pdf.to_dict("records"):
        k = tuple(_norm(rec[c]) for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = rec
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Row sets equal by key; every shared column equal within tolerance."""
    a, e = rows_by_key(actual, key), rows_by_key(expected, key)
    assert set(a) == set(e), f"keys differ: only actual {list(set(a) - set(e))[:5]}, only expected {list(set(e) - set(a))[:5]}"
    cols = [c for c in expected.columns if c in actual.columns]
    bad = []
    for k, rec in e.items():
        for c in cols:
            if not _close(a[k][c], rec[c], rel, abs_):
                bad.append((k, c, a[k][c], rec[c]))
    assert not bad, f"{len(bad)} cells differ, e.g. {bad[:5]}"


def compare_sql(spark_df, folder: str, sql: str, key: list[str], **tol):
    actual = spark_df.toPandas()
    expected = duck(folder).execute(sql).df()
    assert list(actual.columns) == list(expected.columns) or set(expected.columns) <= set(actual.columns), (
        f"columns {list(actual.columns)} vs {list(expected.columns)}"
    )
    assert_same(actual, expected, key, **tol)
    return actual
