"""Readers for the raw tables.

A table lives at ``<tables_dir>/<name>.parquet``, a single Parquet file or a
folder of them.  Readers check the stored schema against the declared one
before anything runs, so a wrong export fails at planning time instead of
producing wrong numbers.

``stored_order=True`` adds ``src_file`` and ``src_row`` (file path and the
row's position within its file, from Spark's hidden ``_metadata`` column).
Ordering by them reproduces the export order, which decides which re-exported
state of a CRM lead is the newest.  It costs no shuffle and no extra pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcredit.sources.schemas import (
    ADS_SCHEMA,
    LEAD_OPENS_SCHEMA,
    LEADS_SCHEMA,
    SESSIONS_SCHEMA,
    check_schema,
)

# Spend export tables and the platform label each one carries in reports.
PLATFORM_TABLES = {"yandex": "ya_ads", "vk": "vk_ads"}

ORDER_COLUMNS = ["src_file", "src_row"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType,
    stored_order: bool = False,
) -> DataFrame:
    """Read one table, check its schema and return the declared columns."""
    raw = spark.read.parquet(table_path(tables_dir, name))
    checked = check_schema(raw, schema, name)
    if not stored_order:
        return checked
    return checked.select(
        "*",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )


def read_sessions(spark: SparkSession, tables_dir: str, stored_order: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "sessions", SESSIONS_SCHEMA, stored_order)


def read_leads(spark: SparkSession, tables_dir: str, stored_order: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "leads", LEADS_SCHEMA, stored_order)


def read_lead_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lead_opens", LEAD_OPENS_SCHEMA)


def read_ads(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Both spend exports, keyed by platform label ('yandex', 'vk')."""
    return {
        platform: read_table(spark, tables_dir, table, ADS_SCHEMA)
        for platform, table in PLATFORM_TABLES.items()
    }
