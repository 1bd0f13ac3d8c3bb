"""Shared fixtures: one local Spark session, the test-data folder, and a
comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from tunelake.session import local_session

TABLES = ["songs", "song_files", "tag_responses", "place_responses", "country_borders"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tunelake-tests")
    yield session
    session.stop()


def _norm(v, digits: int = 6):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def duck_rows(sql: str, folder: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def as_multiset(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    got = as_multiset(spark_df.collect())
    want = as_multiset(duck_rows(sql, folder))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
