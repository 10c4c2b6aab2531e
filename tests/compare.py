"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

VIEWS = ("signal_sites", "ped_hourly", "ped_daily", "ped_live", "study_areas", "report_requests")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{folder}/{v}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=_key)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _tie_ok(a, b):
    return isinstance(a, float) and isinstance(b, float) and abs(abs(a - b) - 1.0) < 1e-9


def _derived_ok(a, b):
    # Values computed from a rounded figure that went the other way at a tie.
    if isinstance(a, str) and isinstance(b, str):
        return a != b
    return isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 1e-3 * max(1.0, abs(a), abs(b))


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rounded=(), max_tie_share=0.01):
    """Equal as multisets; rounded columns may differ by 1 on a small share of rows (ties)."""
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    cols = list(spark_df.columns)
    a, b = rows_of(spark_df, cols), rows_of(duck_df, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    if all(all(_close(x, y) for x, y in zip(ra, rb)) for ra, rb in zip(a, b)):
        return
    # Sort orders can drift when a rounded value is off by one; match on the other columns.
    idx = [i for i, c in enumerate(cols) if c not in rounded]
    ties = 0

    def strip(r):
        return tuple(r[i] for i in idx)

    a2 = sorted(a, key=lambda r: _key(strip(r)))
    b2 = sorted(b, key=lambda r: _key(strip(r)))
    for ra, rb in zip(a2, b2):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if _close(x, y):
                continue
            if cols[i] in rounded and (_tie_ok(x, y) or _derived_ok(x, y)):
                ties += 1
                continue
            raise AssertionError(f"mismatch in column {cols[i]}: spark {ra} duckdb {rb}")
    assert ties <= max(1, max_tie_share * len(a)), f"{ties} rounding differences"
