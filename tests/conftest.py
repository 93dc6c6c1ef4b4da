"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from linkrank.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, partitions=8, app="linkrank-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


def data_dir(name: str) -> str:
    """A table folder (``sf0.001``, ``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


TABLES = [
    "site_pages", "site_links", "crawl_text", "monitor_text", "monitor_csv",
    "timing_lines", "run_settings",
]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _plain(v):
    """UTC-aware timestamps as naive UTC, as Spark returns them in a UTC session."""
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-12) -> bool:
    a, b = _plain(a), _plain(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], key: int | tuple = 0, rel: float = 1e-9) -> None:
    """Compare two row lists as multisets ordered by ``key``, floats with tolerance."""
    keys = key if isinstance(key, tuple) else (key,)

    def sort_key(r):
        return tuple((r[k] is None, _plain(r[k])) for k in keys) + tuple(repr(_plain(x)) for x in r)

    got = sorted((tuple(r) for r in got), key=sort_key)
    want = sorted((tuple(r) for r in want), key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(close(x, y, rel) for x, y in zip(g, w)), f"{g} != {w}"
