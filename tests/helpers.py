"""Comparison helpers: order-insensitive row multisets, and DuckDB over a folder of tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def multiset(rows) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in rows), key=repr)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def assert_same_rows(df, rows) -> None:
    got, want = multiset(df.collect()), multiset(rows)
    assert got == want, f"got {len(got)} rows, want {len(want)}; first got {got[:5]}, first want {want[:5]}"


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
