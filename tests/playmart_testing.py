"""Shared fixtures: one local Spark session, the data folders, DuckDB views, comparisons."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from playmart.session import build_session

TABLES = ["play_log", "song_records", "landing_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                assert u is not None and w is not None and math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-6), (x, y)
            else:
                assert u == w, (x, y)
