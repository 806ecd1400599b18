"""Compare a Spark job with its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "option_sales",
    "option_catalog",
    "item_catalog",
    "calendar_events",
    "submission_template",
    "api_responses",
    "history_uploads",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]

    def key(r):
        return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in r)

    return sorted(rows, key=key)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare(spark_df, con, sql: str, tol: float = 1e-6) -> tuple[bool, str]:
    """Return (equal, message) for a Spark frame against a DuckDB query."""
    cols = spark_df.columns
    got = _rows([tuple(r) for r in spark_df.collect()])
    ref = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) AS q").fetchall()
    want = _rows(ref)
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if not all(_close(a, b, tol) for a, b in zip(g, w)):
            return False, f"first difference: got {g} want {w}"
    return True, f"{len(got)} rows equal"
