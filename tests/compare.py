"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

FEED_TABLES = ("ticket_sales", "event_sections", "weather_obs", "weather_stations")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def same_rows(actual, expected, *, ordered: bool = False, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Assert two lists of tuples hold the same rows (as multisets unless ``ordered``)."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i} widths differ: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None:
                    assert u is None and w is None, f"row {i}: {x} vs {y}"
                else:
                    assert math.isclose(u, w, rel_tol=rel, abs_tol=abs_tol), f"row {i}: {x} vs {y}"
            else:
                assert u == w, f"row {i}: {x} vs {y}"


def check_against_sql(df, sql: str, folder: str, **kw):
    expected = duckdb_over(folder).execute(sql).fetchall()
    actual = [tuple(r) for r in df.collect()]
    same_rows(actual, expected, **kw)
