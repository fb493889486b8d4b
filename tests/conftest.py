"""Shared fixtures: one local Spark session, data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("sessions", "leads", "vk_ads", "ya_ads")


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="adcredit-tests-"))


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("adcredit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``tables_dir``."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    # The export order of the leads, for "newest exported state" statements.
    con.execute(
        "CREATE VIEW leads_ordered AS SELECT * FROM "
        f"read_parquet('{tables_dir}/leads.parquet', file_row_number = true)"
    )
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(actual, expected, context: str = ""):
    a, b = as_bag(actual), as_bag(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{context}: {len(a)} rows vs {len(b)} expected; "
            f"unexpected {sorted(sa - sb, key=repr)[:3]}; missing {sorted(sb - sa, key=repr)[:3]}"
        )


def check_against_sql(spark_df, tables_dir: str, sql: str, context: str = ""):
    expected = duck_for(tables_dir).execute(sql).fetchall()
    assert_same_rows(spark_df.collect(), expected, context)
