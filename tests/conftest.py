"""Shared fixtures: one local Spark session, DuckDB views over the sample tables, and a comparator."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "movies", "users", "ratings", "tags", "rating_log", "signups", "pref_updates",
    "api_requests", "movie_factors", "user_factors",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("reelrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="reelrank-test-")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("reelrank.output.dir", os.path.join(scratch, "tables"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_small():
    return duck_for(sf_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(sf_dir("odd")) if os.path.isdir(sf_dir("odd")) else None


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return cols, sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, cols, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in data), key=repr)


def assert_same_rows(df, con, sql, digits=6):
    cols, got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"
