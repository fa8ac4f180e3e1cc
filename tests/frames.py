"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["patients", "encounters", "conditions", "procedures", "providers", "payers",
          "sql_requests", "summary_log"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", str(v) if not isinstance(v, float) else f"{v:.6g}") for v in row)


def same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(left, right, limit=5):
    """Multiset difference report; empty when equal (floats compared with tolerance)."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted(left, key=_key)
    rs = sorted(right, key=_key)
    bad = []
    for a, b in zip(ls, rs):
        if not all(same(x, y) for x, y in zip(a, b)):
            bad.append((a, b))
            if len(bad) >= limit:
                break
    return "" if not bad else "\n".join(f"spark={a}\nduck ={b}" for a, b in bad)
