"""Comparing a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt

        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm_value(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    rel = con.execute(sql)
    return [tuple(_norm_value(x) for x in row) for row in rel.fetchall()]


def _sort_key(row):
    return tuple((x is None, _round_key(x)) for x in row)


def _round_key(x):
    if isinstance(x, float):
        return f"{x:.6g}"
    if isinstance(x, tuple):
        return str(tuple(_round_key(y) for y in x))
    return str(x)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_bag(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9, label: str = ""):
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)}"
    ls = sorted(left, key=_sort_key)
    rs = sorted(right, key=_sort_key)
    bad = [(a, b) for a, b in zip(ls, rs) if not _close(a, b, rel, abs_tol)]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[:3]}"
