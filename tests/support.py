"""Shared helpers for the test suite: table folders, DuckDB statements, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["daily_bars", "bar_messages", "snapshot_messages", "asset_bars"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` in DuckDB with each input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _sort_key(row, positions):
    out = []
    for i in positions:
        v = row[i]
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, list):
            out.append((2, str(v)))
        else:
            out.append((1, v))
    return tuple(out)


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (
            isinstance(a, list)
            and isinstance(b, list)
            and len(a) == len(b)
            and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
        )
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not (
        isinstance(a, bool) or isinstance(b, bool)
    ):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def assert_rows_match(actual_cols, actual_rows, expected_cols, expected_rows, key=None,
                      rtol=1e-9, atol=1e-9):
    """Same columns in the same order and the same multiset of rows, floats within tolerance."""
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    actual = [[_norm(v) for v in r] for r in actual_rows]
    expected = [[_norm(v) for v in r] for r in expected_rows]
    assert len(actual) == len(expected), (len(actual), len(expected))
    positions = (
        [list(actual_cols).index(k) for k in key] if key else list(range(len(actual_cols)))
    )
    actual.sort(key=lambda r: _sort_key(r, positions))
    expected.sort(key=lambda r: _sort_key(r, positions))
    for a, e in zip(actual, expected):
        for name, x, y in zip(actual_cols, a, e):
            assert _close(x, y, rtol, atol), f"{name}: {x!r} != {y!r} in {a} vs {e}"


def assert_matches_sql(df, sql, folder, key=None, rtol=1e-9, atol=1e-9):
    """Compares a Spark DataFrame with a DuckDB statement over the tables in ``folder``."""
    cols, rows = duckdb_rows(sql, folder)
    actual = [tuple(r) for r in df.collect()]
    assert_rows_match(df.columns, actual, cols, rows, key=key, rtol=rtol, atol=atol)


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
