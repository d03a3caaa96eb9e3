"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def assert_matches(df, tables_dir, sql, ordered=False):
    """Same columns, same row count and the same values (floats to ~1e-7)."""
    cols, expected = duck_rows(tables_dir, sql)
    got_rows = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in got_rows]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
