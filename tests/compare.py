"""Compare a Spark DataFrame with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _round_floats(row, digits=6):
    return tuple(round(x, digits) if isinstance(x, float) else x for x in row)


def assert_same(df, con, sql: str, rel: float = 1e-9, columns=None):
    """Assert that ``df`` and the SQL result hold the same rows (any order),
    doubles equal within ``rel``."""
    cols = columns or df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == list(cols), f"columns differ: {names} != {cols}"
    want = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_sorted = sorted(got, key=lambda r: _key(_round_floats(r)))
    want_sorted = sorted(want, key=lambda r: _key(_round_floats(r)))
    for g, w in zip(got_sorted, want_sorted):
        assert _close(g, w, rel), f"row differs:\n spark {g}\n duck  {w}"
