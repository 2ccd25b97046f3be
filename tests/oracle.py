"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float, str)) else v) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, allow_empty: bool = False, rel: float = 1e-6):
    """Multiset equality of a Spark DataFrame and DuckDB SQL, with float tolerance."""
    cols, got = rows_of(df)
    dcols, want = duck_rows(data_dir, sql)
    want = [tuple(_norm(v) for v in r) for r in want]
    assert cols == dcols, f"columns differ: {cols} vs {dcols}"
    if not allow_empty:
        assert want, "oracle returned no rows"
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert _close(g, w, rel), f"row differs:\n spark {g}\n duck  {w}"
