"""Comparing a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "sales_records", "datasets", "upload_lines", "questions", "answers", "report_requests", "analysis_requests",
    "lineitem", "orders", "part", "customer", "nation", "region",
)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT) else _norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
        return a == b
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, key=None):
    """Assert two results hold the same rows (order-insensitive, float tolerant)."""
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    b = _rows(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if key:
        idx = [cols.index(k) for k in key]
        a.sort(key=lambda r: _key([r[i] for i in idx]))
        b.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        a.sort(key=_key)
        b.sort(key=_key)
    for x, y in zip(a, b):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"\n got {x}\nwant {y}"
