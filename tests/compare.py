"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["trips", "taxi_zones", "matrix_lines", "basket_lines", "reviews", "review_labels"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("", "")
    return (type(v).__name__, v)


def _key(row):
    return tuple(("0", "") if v is None else ("1", _sortable(v)) for v in row)


def _sortable(v):
    if isinstance(v, (list, tuple)):
        return tuple(_sortable(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(df, data_dir: str, sql: str, rel: float = 1e-9, key_cols: int | None = None):
    """Rows of ``df`` equal the rows of ``sql`` as multisets (floats within ``rel``)."""
    cols, expected = duck(data_dir, sql)
    got_rows = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    k = key_cols or len(cols)
    got = sorted(got_rows, key=lambda r: _key(r[:k]))
    exp = sorted(expected, key=lambda r: _key(r[:k]))
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert all(close(x, y, rel) for x, y in zip(g, e)), (g, e)
