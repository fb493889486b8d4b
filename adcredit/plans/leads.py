"""Lead-level jobs: current lead state, conflicts, buyers and unattributed leads.

Several of these need "the newest exported state of a lead".  The CRM export
appends re-exported leads at the end, so the newest state is the last row in
stored order, read from the file path and row position of each row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.functions.rules import DONE_REASON, SALE_REASON, WON_STATUS, is_paid, sale_or_won
from adcredit.operators.state import latest_per_key, merge_latest, read_state
from adcredit.plans import sqltext as S
from adcredit.sources import read_leads, read_sessions
from adcredit.sources.sinks import output_path
from adcredit.sources.tables import ORDER_COLUMNS

LEAD_FIELDS = ["visitor_id", "lead_id", "created_at", "amount", "closing_reason", "status_id"]


def source_scope(tables_dir: str) -> str:
    """Short stable id of an input folder, so each source keeps its own state."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def lead_status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead rows whose closing reason and status disagree about a sale."""
    leads = read_leads(spark, tables_dir)
    by_reason = F.coalesce(F.col("closing_reason").isin(SALE_REASON, DONE_REASON), F.lit(False))
    by_status = F.coalesce(F.col("status_id") == F.lit(WON_STATUS), F.lit(False))
    kind = (
        F.when(by_reason & ~by_status, "reason_without_status")
        .when(by_status & ~by_reason, "status_without_reason")
    )
    return leads.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def current_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest exported state per lead_id, as a lazy plan."""
    leads = read_leads(spark, tables_dir, stored_order=True)
    return latest_per_key(leads, "lead_id", ORDER_COLUMNS, LEAD_FIELDS).select(*LEAD_FIELDS)


def lead_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the lead export into the current-state lead table and return the table.

    The table lives under the warehouse, one per input folder; merging the
    same export again leaves it unchanged.
    """
    path = output_path(spark, f"lead_current_state/src={source_scope(tables_dir)}")
    updates = read_leads(spark, tables_dir, stored_order=True)
    merge_latest(spark, path, updates, "lead_id", ORDER_COLUMNS, LEAD_FIELDS)
    stored = read_state(spark, path)
    return (stored if stored is not None else updates.limit(0)).select(*LEAD_FIELDS)


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors with at least two bought leads, judged by each lead's current state."""
    leads = read_leads(spark, tables_dir, stored_order=True).filter(F.col("visitor_id").isNotNull())
    current = latest_per_key(leads, "lead_id", ORDER_COLUMNS, LEAD_FIELDS)
    bought = current.filter(sale_or_won())
    per_visitor = bought.groupBy("visitor_id").agg(
        F.count_distinct("lead_id").alias("purchases"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("amount"),
        F.min("created_at").alias("first_purchase_at"),
        F.max("created_at").alias("last_purchase_at"),
    )
    return per_visitor.filter(F.col("purchases") >= 2)


def unattributed_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lead row that last-paid-click attribution credits to nobody, with the reason.

    One aggregate over the visits gives, per visitor, whether it visited,
    whether it had a paid visit and the latest paid visit (NULL date counting
    as latest); the leads are then left-joined to that one row per visitor.
    """
    per_visitor = (
        read_sessions(spark, tables_dir)
        .filter(F.col("visitor_id").isNotNull())
        .groupBy(F.col("visitor_id").alias("s_visitor"))
        .agg(
            F.count(F.when(is_paid(), 1)).alias("paid_visits"),
            F.count(F.when(is_paid() & F.col("visit_date").isNull(), 1)).alias("paid_undated"),
            F.max(F.when(is_paid(), F.col("visit_date"))).alias("last_paid"),
        )
    )
    leads = read_leads(spark, tables_dir)
    joined = leads.join(per_visitor, leads["visitor_id"] == per_visitor["s_visitor"], "left")
    reason = (
        F.when(F.col("visitor_id").isNull(), "no_visitor")
        .when(F.col("s_visitor").isNull(), "no_visit")
        .when(F.col("paid_visits") == 0, "no_paid_visit")
        .when(
            (F.col("paid_undated") > 0) | (F.col("created_at") < F.col("last_paid")),
            "before_last_paid_visit",
        )
    )
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *LEAD_FIELDS, "reason"
    )


def visitor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visitor: visits, channels, leads, purchases and revenue.

    Visits and leads are each reduced to one row per visitor first (partial
    aggregates, so a crawler's rows are combined on the map side), then the
    two are full-outer-joined.  Sources are a distinct set, bounded by the
    number of distinct source values, not by the visitor's visit count.
    """
    visits = (
        read_sessions(spark, tables_dir)
        .filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
            F.count(F.lit(1)).alias("visits"),
            F.array_sort(F.collect_set("source")).alias("sources"),
        )
    )
    lead_rows = read_leads(spark, tables_dir, stored_order=True).filter(F.col("visitor_id").isNotNull())
    per_lead = lead_rows.groupBy("visitor_id", "lead_id").agg(
        F.max(sale_or_won()).alias("bought"),
        F.max(F.struct(*ORDER_COLUMNS, "amount"))["amount"].alias("last_amount"),
    )
    leads = per_lead.groupBy(F.col("visitor_id").alias("l_visitor")).agg(
        F.count("lead_id").alias("leads"),
        F.count(F.when(F.col("bought"), F.col("lead_id"))).alias("purchases"),
        F.sum(F.when(F.col("bought"), F.coalesce(F.col("last_amount"), F.lit(0))).otherwise(0)).alias("revenue"),
    )
    both = visits.join(leads, visits["visitor_id"] == leads["l_visitor"], "full_outer")
    return both.select(
        F.coalesce("visitor_id", "l_visitor").alias("visitor_id"),
        "first_visit",
        "last_visit",
        F.coalesce("visits", F.lit(0)).alias("visits"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"),
        F.coalesce("leads", F.lit(0)).alias("leads"),
        F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
    )


LEAD_STATUS_CONFLICTS_SQL = """
SELECT *, CASE WHEN coalesce(closing_reason IN ('Успешная продажа', 'Успешно реализовано'), false)
               THEN 'reason_without_status' ELSE 'status_without_reason' END AS kind
FROM leads
WHERE coalesce(closing_reason IN ('Успешная продажа', 'Успешно реализовано'), false)
   <> coalesce(status_id = 142, false)
"""

LEAD_CURRENT_STATE_SQL = """
SELECT visitor_id, lead_id, created_at, amount, closing_reason, status_id FROM (
  SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY file_row_number DESC) AS k
  FROM leads_ordered) WHERE k = 1
"""

REPEAT_BUYERS_SQL = f"""
SELECT visitor_id, count(DISTINCT lead_id) AS purchases, CAST(sum(coalesce(amount, 0)) AS BIGINT) AS amount,
       min(created_at), max(created_at)
FROM (
  SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY file_row_number DESC) AS k
  FROM leads_ordered WHERE visitor_id IS NOT NULL)
WHERE k = 1 AND {S.SALE_OR_WON}
GROUP BY visitor_id HAVING count(DISTINCT lead_id) >= 2
"""

UNATTRIBUTED_LEADS_SQL = f"""
SELECT l.*, CASE
    WHEN l.visitor_id IS NULL THEN 'no_visitor'
    WHEN v.visitor_id IS NULL THEN 'no_visit'
    WHEN v.paid = 0 THEN 'no_paid_visit'
    WHEN v.undated > 0 OR l.created_at < v.last_paid THEN 'before_last_paid_visit' END AS reason
FROM leads l
LEFT JOIN (SELECT visitor_id, count(CASE WHEN {S.PAID} THEN 1 END) AS paid,
                  count(CASE WHEN {S.PAID} AND visit_date IS NULL THEN 1 END) AS undated,
                  max(CASE WHEN {S.PAID} THEN visit_date END) AS last_paid
           FROM sessions WHERE visitor_id IS NOT NULL GROUP BY 1) v
  ON l.visitor_id = v.visitor_id
WHERE l.visitor_id IS NULL OR v.visitor_id IS NULL OR v.paid = 0 OR v.undated > 0
   OR l.created_at < v.last_paid
"""

VISITOR_PROFILE_SQL = f"""
WITH v AS (
  SELECT visitor_id, min(visit_date) AS f, max(visit_date) AS l, count(*) AS n,
         list_sort(list_distinct(list(source) FILTER (WHERE source IS NOT NULL))) AS s
  FROM sessions WHERE visitor_id IS NOT NULL GROUP BY 1),
pl AS (
  SELECT visitor_id, lead_id, bool_or(coalesce({S.SALE_OR_WON}, false)) AS bought,
         arg_max(amount, file_row_number) AS last_amount
  FROM leads_ordered WHERE visitor_id IS NOT NULL GROUP BY 1, 2),
ld AS (
  SELECT visitor_id, count(lead_id) AS leads, count(CASE WHEN bought THEN lead_id END) AS purchases,
         sum(CASE WHEN bought THEN coalesce(last_amount, 0) ELSE 0 END) AS revenue
  FROM pl GROUP BY 1)
SELECT coalesce(v.visitor_id, ld.visitor_id), v.f, v.l, coalesce(v.n, 0), coalesce(v.s, []),
       coalesce(ld.leads, 0), coalesce(ld.purchases, 0), CAST(coalesce(ld.revenue, 0) AS BIGINT)
FROM v FULL OUTER JOIN ld ON v.visitor_id = ld.visitor_id
"""
