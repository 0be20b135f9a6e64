"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(base_dir: str, sql: str):
    """Run ``sql`` with every table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(f"{float(v):.{digits}g}")
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_matches_sql(df, base_dir: str, sql: str, digits: int = 9, ordered: bool = False):
    """Same column names and the same rows (as a bag, or in order) as the SQL."""
    cols, expected = duck_rows(base_dir, sql)
    assert list(df.columns) == cols, (list(df.columns), cols)
    actual = [tuple(r) for r in df.collect()]
    if ordered:
        a = [tuple(_norm(v, digits) for v in r) for r in actual]
        e = [tuple(_norm(v, digits) for v in r) for r in expected]
        assert a == e
    else:
        a, e = normalise(actual, digits), normalise(expected, digits)
        assert len(a) == len(e), (len(a), len(e))
        for x, y in zip(a, e):
            assert x == y, (x, y)
