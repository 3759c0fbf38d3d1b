"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["producers", "vehicles", "pickups", "batches", "fleet_snapshots", "municipalities"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(canon(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(canon(v) for v in r) for r in con.execute(sql).fetchall()]


def diff_rows(got, want, limit=5):
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    problems = []
    if len(got_s) != len(want_s):
        problems.append(f"row count {len(got_s)} != {len(want_s)}")
    for g, w in zip(got_s, want_s):
        if not (len(g) == len(w) and all(same_value(x, y) for x, y in zip(g, w))):
            problems.append(f"got {g}\n want {w}")
            if len(problems) >= limit:
                break
    return problems


def assert_matches_sql(df, data_dir: str, sql: str):
    con = duck(data_dir)
    want_cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == want_cols, (df.columns, want_cols)
    problems = diff_rows(rows_of_spark(df), rows_of_sql(con, sql))
    assert not problems, "\n".join(problems)
