"""Attribution jobs: which visit gets the credit for each lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcredit.operators.attribution import (
    attribute_all_leads,
    attribute_first_touch,
    attribute_one_lead,
)
from adcredit.functions.rules import is_not_organic, is_paid
from adcredit.plans import sqltext as S
from adcredit.sources import read_leads, read_sessions
from adcredit.sources.schemas import LEADS_SCHEMA
from adcredit.sources.sinks import export_csv, output_path, read_csv, store

ATTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        *[f for f in LEADS_SCHEMA.fields if f.name != "visitor_id"],
    ]
)

def top_order() -> list:
    """Order of the top-rows report: largest amount first, then oldest visit
    and smallest tags; visitor, lead and the other lead columns make it total."""
    return [
        F.col("amount").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
        F.col("visitor_id").asc_nulls_last(),
        F.col("lead_id").asc_nulls_last(),
        F.col("created_at").asc_nulls_last(),
        F.col("status_id").asc_nulls_last(),
        F.col("closing_reason").asc_nulls_last(),
    ]


def last_paid_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's last paid visit with every lead created at or after it.

    Stored as the ``last_paid_click`` attribution table and returned from it.
    """
    rows = attribute_all_leads(read_sessions(spark, tables_dir), read_leads(spark, tables_dir))
    return store(spark, rows, "last_paid_click")


def last_paid_click_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-paid-click rows as a lazy plan, without storing them."""
    return attribute_all_leads(read_sessions(spark, tables_dir), read_leads(spark, tables_dir))


def last_paid_click_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest-amount attribution rows, exported as a CSV file.

    The limit is the report itself (a top-k), planned as a per-partition
    top-k followed by one merge of at most k rows per partition.
    """
    top = last_paid_click_rows(spark, tables_dir).orderBy(*top_order()).limit(k)
    path = output_path(spark, f"last_paid_click_top{k}_csv")
    export_csv(top, path, single_file=True)
    return read_csv(spark, path, ATTRIBUTION_SCHEMA).orderBy(*top_order())


def last_paid_click_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_paid_click_top(spark, tables_dir, 10)


def last_paid_click_one_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's last paid visit with its earliest qualifying lead, if any."""
    return attribute_one_lead(read_sessions(spark, tables_dir), read_leads(spark, tables_dir), is_paid)


def last_non_organic_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's latest non-organic visit with its earliest later lead."""
    return attribute_one_lead(
        read_sessions(spark, tables_dir), read_leads(spark, tables_dir), is_not_organic
    )


def first_paid_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-touch alternative: each visitor's first paid visit and its earliest later lead."""
    return attribute_first_touch(read_sessions(spark, tables_dir), read_leads(spark, tables_dir))


LAST_PAID_CLICK_SQL = f"""
SELECT p.visitor_id, p.visit_date, p.utm_source, p.utm_medium, p.utm_campaign,
       l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id
FROM ({S.last_visit(S.PAID)}) p
LEFT JOIN leads l ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at
"""

LAST_PAID_CLICK_TOP10_SQL = f"""
SELECT * FROM ({LAST_PAID_CLICK_SQL})
ORDER BY amount DESC NULLS LAST, visit_date, utm_source, utm_medium, utm_campaign,
         visitor_id, lead_id, created_at, status_id, closing_reason
LIMIT 10
"""

LAST_PAID_CLICK_ONE_LEAD_SQL = S.one_lead(S.PAID)

LAST_NON_ORGANIC_TOUCH_SQL = S.one_lead(S.NOT_ORGANIC)

FIRST_PAID_CLICK_ATTRIBUTION_SQL = f"""
SELECT visitor_id, visit_date, utm_source, utm_medium, utm_campaign,
       lead_id, created_at, amount, closing_reason, status_id
FROM (
  SELECT p.*, l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id,
         row_number() OVER (
           PARTITION BY p.visitor_id
           ORDER BY l.created_at NULLS LAST, l.lead_id NULLS LAST, l.amount NULLS LAST,
                    l.status_id NULLS LAST, l.closing_reason NULLS LAST) AS lrn
  FROM (
    SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium,
           campaign AS utm_campaign
    FROM (
      SELECT *, row_number() OVER (
          PARTITION BY visitor_id
          ORDER BY visit_date ASC, source ASC NULLS LAST,
                   medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn
      FROM sessions
      WHERE {S.PAID} AND visitor_id IS NOT NULL AND visit_date IS NOT NULL
    ) WHERE rn = 1
  ) p
  LEFT JOIN leads l ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at
) WHERE lrn = 1
"""
