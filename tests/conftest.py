"""Shared fixtures: one local Spark session, table folders, result comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from pkgvault.schemas import RAW
from pkgvault.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4)
    yield session
    session.stop()


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, bytes):
        return v.hex()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if hasattr(v, "isoformat") and not isinstance(v, str):
        if getattr(v, "tzinfo", None) is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return v
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) for x in rec))
    return sorted(rows, key=repr)


def spark_rows(df, columns=None) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    columns = columns or list(pdf.columns)
    return columns, normalized_rows(pdf, columns)


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = ""):
    if actual == expected:
        return
    a, e = set(map(repr, actual)), set(map(repr, expected))
    extra, missing = sorted(a - e)[:5], sorted(e - a)[:5]
    raise AssertionError(f"{label}: {len(actual)} rows vs {len(expected)} expected\n"
                         f"unexpected: {extra}\nmissing: {missing}")
