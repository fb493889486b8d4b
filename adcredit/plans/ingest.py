"""Loading raw exports into stored tables, and exporting reports.

Stored tables are written with overwrite, so a rerun over the same input
replaces the table instead of appending to it.  Day-partitioned writes sort
each task's rows by day before writing instead of shuffling: the exports
arrive in rough time order, so a task touches few days and writes one file
per day it holds, and no single task has to take a whole day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date
from adcredit.operators.attribution import ATTRIBUTION_COLUMNS
from adcredit.operators.spend import tag_platforms
from adcredit.plans import sqltext as S
from adcredit.plans.attribution import ATTRIBUTION_SCHEMA, last_paid_click_rows
from adcredit.sources import read_ads, read_sessions
from adcredit.sources.schemas import SESSIONS_SCHEMA
from adcredit.sources.sinks import check_csv, checkpoint_dir, export_csv, output_path, read_csv_text

SESSION_COLUMNS = [f.name for f in SESSIONS_SCHEMA.fields]

def _failed_rule() -> F.Column:
    """The first rule a visit row fails, or NULL for a usable row."""
    return F.when(F.col("visitor_id").isNull(), F.lit("visitor_id is null")).when(
        F.col("visit_date").isNull(), F.lit("visit_date is null")
    )


def split_usable_visits(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows with visit_day, quarantined rows with the failed rule)."""
    flagged = sessions.withColumn("failed_rule", _failed_rule())
    usable = flagged.filter(F.col("failed_rule").isNull()).select(
        *SESSION_COLUMNS, calendar_date("visit_date").alias("visit_day")
    )
    quarantined = flagged.filter(F.col("failed_rule").isNotNull())
    return usable, quarantined


def ingest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the visit export into the day-partitioned visits table.

    The schema is checked before anything is read.  Rows without a visitor
    or a visit time go to ``sessions_quarantine`` with the rule they failed;
    every other row is stored unchanged, repeats included, under its visit
    day.  Returns the stored table.
    """
    usable, quarantined = split_usable_visits(read_sessions(spark, tables_dir))
    path = output_path(spark, "sessions")
    usable.sortWithinPartitions("visit_day").write.mode("overwrite").partitionBy("visit_day").parquet(path)
    quarantined.write.mode("overwrite").parquet(output_path(spark, "sessions_quarantine"))
    stored = spark.read.parquet(path)
    return stored.select(*SESSION_COLUMNS, F.col("visit_day").cast("date").alias("visit_day"))


def ingest_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both platforms' spend exports into one spend table tagged with the platform.

    Every line is kept: repeats, zero and negative lines and back-dated days.
    Both schemas are checked first.  Returns the stored table.
    """
    lines = tag_platforms(read_ads(spark, tables_dir))
    path = output_path(spark, "ad_spend")
    lines.sortWithinPartitions("campaign_date").write.mode("overwrite").partitionBy("campaign_date").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(
        F.col("campaign_date").cast("date").alias("campaign_date"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "daily_spent",
        "ad_platform",
    )


def last_paid_click_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole last-paid-click attribution as a CSV folder; return it read back as text.

    Timestamps are written with milliseconds, lead ids stay text, NULL is an
    empty field.  All rows are read back with the declared schema and compared
    with those written.
    """
    path = output_path(spark, "last_paid_click_csv")
    checkpoint_dir(spark)
    rows = last_paid_click_rows(spark, tables_dir).checkpoint()
    export_csv(rows, path)
    check_csv(path, rows, ATTRIBUTION_SCHEMA)
    return read_csv_text(spark, path, ATTRIBUTION_COLUMNS)


INGEST_SESSIONS_SQL = """
SELECT *, CAST(visit_date AS DATE) AS visit_day FROM sessions
WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
"""

INGEST_AD_SPEND_SQL = f"SELECT campaign_date, utm_source, utm_medium, utm_campaign, daily_spent, ad_platform FROM {S.ALL_SPEND}"

LAST_PAID_CLICK_CSV_EXPORT_SQL = f"""
SELECT p.visitor_id, strftime(p.visit_date, '%Y-%m-%d %H:%M:%S.%g'), p.utm_source, p.utm_medium,
       p.utm_campaign, l.lead_id, strftime(l.created_at, '%Y-%m-%d %H:%M:%S.%g'),
       CAST(l.amount AS VARCHAR), l.closing_reason, CAST(l.status_id AS VARCHAR)
FROM ({S.last_visit(S.PAID)}) p
LEFT JOIN leads l ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at
"""
