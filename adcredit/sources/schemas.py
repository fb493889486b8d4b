"""Declared schemas of the raw tables and a strict schema check.

Every column is nullable and nothing is declared unique: visitors repeat by
design and leads repeat through CRM re-exports.  Timestamps are local
wall-clock times without a zone, so they are ``TIMESTAMP_NTZ`` and calendar
dates are taken from them without any time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

LEADS_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.IntegerType()),
    ]
)

LEAD_OPENS_SCHEMA = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("opened_at", T.TimestampNTZType()),
    ]
)

# vk_ads and ya_ads share this shape.
ADS_SCHEMA = T.StructType(
    [
        T.StructField("campaign_date", T.DateType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("daily_spent", T.LongType()),
    ]
)


class SchemaMismatchError(ValueError):
    """Raised when an input lacks a declared column or stores another type."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has every declared column with its declared type.

    Extra columns are allowed and dropped; the result has exactly the
    declared columns in declared order.  Nullability is not compared, since
    Parquet writers mark everything nullable anyway.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])
