"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

from tests.conftest import TABLES


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """A comparable, hashable form of one value (floats rounded to 6 places)."""
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, pd.Timestamp) or isinstance(v, dt.datetime):
        ts = pd.Timestamp(v)
        return str(ts.date()) if ts.time() == dt.time(0) else str(ts)
    if isinstance(v, dt.date):
        return str(v)
    if isinstance(v, str):
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_scalar_na(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _scalar_na(x):
    if isinstance(x, (list, tuple, dict, np.ndarray, str)):
        return _norm(x)
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return _norm(x)


def assert_matches(spark_df, base: str, sql: str) -> int:
    """Assert that the Spark DataFrame and the SQL return the same multiset of rows."""
    got = spark_df.toPandas()
    want = duck(base, sql)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g = rows_of(got, columns)
    w = rows_of(want, columns)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first difference:\n spark {a}\n sql   {b}"
    return len(g)
