"""Multi-touch attribution and visitor paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.functions.ordering import asc_nulls_last
from adcredit.functions.rules import is_paid
from adcredit.operators.chains import markov_credit, shapley_credit, touch_transitions
from adcredit.operators.multitouch import (
    credit_touches,
    lead_values,
    windowed_touch_counts,
)
from adcredit.operators.prefilter import probably_among
from adcredit.operators.sequences import collapsed_paths, journeys
from adcredit.operators.state import latest_per_key
from adcredit.plans import sqltext as S
from adcredit.sources import read_leads, read_sessions
from adcredit.sources.sinks import checkpoint_dir
from adcredit.sources.tables import ORDER_COLUMNS

LEAD_FIELDS = ["visitor_id", "lead_id", "created_at", "amount", "closing_reason", "status_id"]

PATH_SEPARATOR = " > "


def _current_leads_with_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = read_leads(spark, tables_dir, stored_order=True).filter(F.col("visitor_id").isNotNull())
    return lead_values(latest_per_key(leads, "lead_id", ORDER_COLUMNS, LEAD_FIELDS))


def _visits_and_leads(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current leads with a visitor, and the paid visits of these visitors, who are numbered in both.

    Credit is worked out in several shuffles by visitor; numbers make them much smaller than the long ids.
    Leads are numbered too.
    """
    checkpoint_dir(spark)
    leads = _current_leads_with_visitor(spark, tables_dir).drop(*ORDER_COLUMNS)
    numbers = leads.select("visitor_id").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.join(numbers, "visitor_id").drop("visitor_id").withColumnRenamed("number", "visitor_id").checkpoint()

    visits = read_sessions(spark, tables_dir).where(is_paid() & F.col("visit_date").isNotNull())
    visits = probably_among(visits.select("visitor_id", "visit_date", "source", "medium", "campaign"), numbers)
    lead_id = F.monotonically_increasing_id().alias("lead_id")
    return numbered(visits), numbered(leads.select("visitor_id", lead_id, "created_at", "amount_value", "purchase_value"))


def linear_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead split equally over its visitor's paid visits in the 30 days before it.

    Touches are counted per lead and credited per visit from running sums, so no lead
    is paired with each of its visitor's visits or campaigns.
    """
    visits, leads = _visits_and_leads(spark, tables_dir)
    return credit_touches(visits, windowed_touch_counts(visits, leads, by=()), "touches")


def time_decay_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead split over its paid touches in 30 days by a seven-day half-life weight.

    The weights are summed per lead and credited per visit from running decayed sums,
    so no lead is paired with each of its visitor's visits or campaigns.
    """
    visits, leads = _visits_and_leads(spark, tables_dir)
    counts = windowed_touch_counts(visits, leads, half_life_days=7.0, by=())
    return credit_touches(visits, counts, "decayed", half_life_days=7.0)


def first_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """created_at of each visitor's earliest lead row."""
    return (
        read_leads(spark, tables_dir)
        .filter(F.col("visitor_id").isNotNull())
        .groupBy(F.col("visitor_id").alias("c_visitor"))
        .agg(F.min("created_at").alias("cutoff"))
    )


def paid_touches_before_first_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid visits with known visitor and date, at or before the visitor's first lead.

    Visitors without a lead keep all their paid visits.  ``converted`` marks
    visitors with a lead.
    """
    visits = read_sessions(spark, tables_dir).filter(
        is_paid() & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()
    )
    cutoffs = first_lead_times(spark, tables_dir)
    joined = visits.join(cutoffs, visits["visitor_id"] == cutoffs["c_visitor"], "left")
    kept = joined.filter(F.col("c_visitor").isNull() | (F.col("visit_date") <= F.col("cutoff")))
    return kept.select(
        "visitor_id",
        "visit_date",
        "source",
        "medium",
        "campaign",
        F.col("c_visitor").isNotNull().alias("converted"),
    )


TOUCH_ORDER = ["visit_date", "source", "medium", "campaign"]


def visitor_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(visitor_id, path array, converted) for every visitor with a paid touch."""
    touches = paid_touches_before_first_lead(spark, tables_dir).withColumn(
        "label", F.coalesce(F.col("source"), F.lit("null"))
    )
    return collapsed_paths(touches, "label", TOUCH_ORDER, ("converted",))


def distinct_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_paths(spark, tables_dir).groupBy("path", "converted").agg(
        F.count(F.lit(1)).alias("visitors")
    )


def conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors took each paid-source path before their first lead."""
    return (
        distinct_paths(spark, tables_dir)
        .groupBy(F.array_join("path", PATH_SEPARATOR).alias("path"))
        .agg(
            F.sum("visitors").alias("visitors"),
            F.coalesce(F.sum(F.when(F.col("converted"), F.col("visitors"))), F.lit(0)).alias("converted"),
        )
    )


def markov_channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions credited to sources by removal effect in a first-order Markov chain."""
    touches = paid_touches_before_first_lead(spark, tables_dir).withColumn("label", F.coalesce("source", F.lit("null")))
    return markov_credit(touch_transitions(touches, "label", TOUCH_ORDER))


def shapley_source_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapley credit of converting visitors to the paid sources they touched before converting."""
    first_seen = (
        read_sessions(spark, tables_dir)
        .filter(is_paid() & F.col("visitor_id").isNotNull() & F.col("source").isNotNull())
        .groupBy("visitor_id", "source")
        .agg(F.min("visit_date").alias("first_touch"))
    )
    cutoffs = first_lead_times(spark, tables_dir)
    touched = first_seen.join(
        cutoffs, (first_seen["visitor_id"] == cutoffs["c_visitor"]) & (first_seen["first_touch"] <= cutoffs["cutoff"])
    )
    coalitions = touched.groupBy("visitor_id").agg(F.collect_set("source").alias("sources"))
    return shapley_credit(coalitions.select("visitor_id", F.array_sort("sources").alias("sources")))


def visit_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's visits grouped into journeys split by more than 30 minutes of inactivity."""
    visits = read_sessions(spark, tables_dir).filter(
        F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()
    )
    first = F.struct(F.struct("visit_date", *asc_nulls_last("source", "medium")).alias("k"), "source", "medium")
    grouped = journeys(
        visits,
        {
            "visits": (F.sum, F.lit(1)),
            "first": (F.min, first),
            "paid_visits": (F.sum, F.when(is_paid(), 1).otherwise(0)),
        },
    )
    return grouped.select(
        "visitor_id",
        "journey_start",
        "journey_end",
        "visits",
        F.col("first.source").alias("first_source"),
        F.col("first.medium").alias("first_medium"),
        "paid_visits",
    )


def _touch_credit_sql(weight: str) -> str:
    return f"""
WITH l AS (
  SELECT *, coalesce(amount, 0) AS amt, CASE WHEN {S.SALE_OR_WON} THEN 1.0 ELSE 0.0 END AS won
  FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY file_row_number DESC) AS k
        FROM leads_ordered WHERE visitor_id IS NOT NULL) WHERE k = 1),
t AS (
  SELECT l.lead_id, l.amt, l.won, s.source, s.medium, s.campaign, {weight} AS w
  FROM l JOIN sessions s ON s.visitor_id = l.visitor_id AND {S.PAID.replace("medium", "s.medium")}
   AND s.visit_date >= l.created_at - INTERVAL 30 DAY AND s.visit_date <= l.created_at),
n AS (SELECT *, w / sum(w) OVER (PARTITION BY lead_id) AS share FROM t)
SELECT source, medium, campaign, sum(share), sum(share * amt), sum(share * won) FROM n GROUP BY 1, 2, 3
"""


LINEAR_TOUCH_ATTRIBUTION_SQL = _touch_credit_sql("1.0")

TIME_DECAY_ATTRIBUTION_SQL = _touch_credit_sql(
    "pow(2.0, -(epoch_us(l.created_at) - epoch_us(s.visit_date)) / 604800000000.0)"
)

TOUCHES_SQL = f"""
SELECT s.visitor_id, s.visit_date, s.source, s.medium, s.campaign, f.visitor_id IS NOT NULL AS converted
FROM sessions s
LEFT JOIN (SELECT visitor_id, min(created_at) AS cutoff FROM leads WHERE visitor_id IS NOT NULL GROUP BY 1) f
  ON s.visitor_id = f.visitor_id
WHERE {S.PAID.replace("medium", "s.medium")} AND s.visitor_id IS NOT NULL AND s.visit_date IS NOT NULL
  AND (f.visitor_id IS NULL OR s.visit_date <= f.cutoff)
"""

CONVERSION_PATHS_SQL = f"""
WITH o AS (
  SELECT *, coalesce(source, 'null') AS label,
         row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date, source NULLS LAST,
                            medium NULLS LAST, campaign NULLS LAST) AS i
  FROM ({TOUCHES_SQL})),
r AS (SELECT *, lag(label) OVER (PARTITION BY visitor_id ORDER BY i) AS prev FROM o),
p AS (SELECT visitor_id, bool_or(converted) AS converted,
             string_agg(label, ' > ' ORDER BY i) FILTER (WHERE prev IS NULL OR prev <> label) AS path
      FROM r GROUP BY 1)
SELECT path, count(*), count(CASE WHEN converted THEN 1 END) FROM p GROUP BY 1
"""

SHAPLEY_SOURCE_ATTRIBUTION_SQL = f"""
WITH c AS (SELECT DISTINCT visitor_id, source FROM ({TOUCHES_SQL}) WHERE converted AND source IS NOT NULL),
k AS (SELECT visitor_id, count(*) AS size FROM c GROUP BY 1)
SELECT c.source, sum(1.0 / k.size), count(*) FROM c JOIN k USING (visitor_id) GROUP BY 1
"""

VISIT_JOURNEYS_SQL = f"""
WITH o AS (
  SELECT *, CASE WHEN lag(visit_date) OVER w IS NULL
                   OR visit_date - lag(visit_date) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
  FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
  WINDOW w AS (PARTITION BY visitor_id ORDER BY visit_date)),
j AS (SELECT *, sum(st) OVER (PARTITION BY visitor_id ORDER BY visit_date, st DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS jn FROM o)
SELECT visitor_id, s, e, n, f.s, f.m, p FROM (
  SELECT visitor_id, min(visit_date) AS s, max(visit_date) AS e, count(*) AS n,
         arg_min({{'s': source, 'm': medium}}, (visit_date, source IS NULL, source, medium IS NULL, medium)) AS f,
         count(CASE WHEN {S.PAID} THEN 1 END) AS p
  FROM j GROUP BY visitor_id, jn)
"""
