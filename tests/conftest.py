"""Shared fixtures: one local session, the test-data folder and an SQL oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import functools
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from starmart import jobs
from starmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starmart-tests-")
    session = build_session(
        "starmart-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


@functools.cache
def silver_files(folder: str) -> str:
    """The warehouse's own silver rows of a folder, stored for SQL over later tables."""
    path = tempfile.mkdtemp(prefix="starmart-silver-") + "/silver"
    jobs.silver_rows(SparkSession.active(), folder).write.parquet(path)
    return path


def oracle_rows(sql: str, folder: str) -> Counter:
    con = duckdb.connect()
    if "layoffs_standardized" in sql:
        con.execute(f"CREATE VIEW layoffs_standardized AS SELECT * FROM read_parquet('{silver_files(folder)}/*.parquet')")
    for file in sorted(os.listdir(folder)):
        if file.endswith(".parquet"):
            name = file[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    return Counter(tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, sql: str, folder: str) -> None:
    got, want = rows_of(df), oracle_rows(sql, folder)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
