"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("trade_records", "feed_frames", "archive_lines", "summary_docs", "watchlist")


def tables_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_query(sql: str, folder: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB with each table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _is_null(x) -> bool:
    if x is None:
        return True
    if isinstance(x, (list, tuple, dict)) or hasattr(x, "__len__") and not isinstance(x, str):
        return False
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def _same(a, b, rel: float) -> bool:
    a_null = _is_null(a)
    b_null = _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9):
    """Assert equal row sets, matching rows by ``keys``; floats compare with
    relative tolerance ``rel`` (double sums depend on order)."""
    actual = _normalize(actual)
    expected = _normalize(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = actual.sort_values(keys, na_position="first").reset_index(drop=True)
    e = expected.sort_values(keys, na_position="first").reset_index(drop=True)
    bad = []
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            if not _same(x, y, rel):
                bad.append((col, i, x, y))
                if len(bad) > 10:
                    break
    assert not bad, f"mismatches (col, row, actual, expected): {bad[:10]}"
