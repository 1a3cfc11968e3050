"""Comparing a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["user_affinity", "credit_accounts", "svm_lines", "scored_rows", "geo_posts", "run_metrics",
          "gate_settings"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _scalar_missing(x) -> bool:
    if isinstance(x, (list, tuple, dict)) or hasattr(x, "tolist"):
        return False
    try:
        return bool(pd.isna(x)) and not isinstance(x, float)
    except (TypeError, ValueError):
        return False


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(None if _scalar_missing(x) else _norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str, tol: float = 1e-6) -> None:
    """The Spark result and the SQL result hold the same multiset of rows."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got, got.columns), rows_of(want, want.columns)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
