"""Dashboard traffic and lead-conversion reports.

Reports on visits take ``counted``, the visits' ``count_new_visitors``, where
a job has it for several of them; otherwise they read the visits themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date, iso_week, iso_weekday, month_name, week_end, week_start
from adcredit.functions.numbers import percent, rounded_ratio
from adcredit.functions.rules import PURCHASE_RULES, done_or_won
from adcredit.operators.traffic import all_visits, distinct_visitors, visits_and_visitors
from adcredit.plans import sqltext as S
from adcredit.sources import read_leads, read_sessions


def traffic_totals(spark: SparkSession, tables_dir: str, counted: DataFrame | None = None) -> DataFrame:
    """All recorded visits and distinct visitors."""
    sessions = read_sessions(spark, tables_dir) if counted is None else counted
    return sessions.agg(
        all_visits(sessions).alias("total_visits_count"),
        distinct_visitors(sessions, "all").alias("unique_visitors_count"),
    )


def visitors_by_source(spark: SparkSession, tables_dir: str, counted: DataFrame | None = None) -> DataFrame:
    """Distinct visitors per traffic source as stored."""
    sessions = read_sessions(spark, tables_dir) if counted is None else counted
    return sessions.groupBy(F.col("source").alias("utm_source")).agg(
        distinct_visitors(sessions, "source").alias("unique_visitors")
    )


def channel_overview(spark: SparkSession, tables_dir: str, counted: DataFrame | None = None) -> DataFrame:
    """Visitors, visits and share of all visits per (source, medium).

    The grand total comes from a window over the aggregated channels (one
    row each), not over raw visits.  avg_daily_visits reproduces the
    dashboard's definition, an average over the channel itself, so it
    equals total_visits; ``channel_avg_daily_visits`` has the true average.
    """
    channels = visits_and_visitors(
        read_sessions(spark, tables_dir) if counted is None else counted,
        [F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium")],
        "channel",
    )
    everything = Window.partitionBy()
    return channels.select(
        "utm_source",
        "utm_medium",
        "unique_visitors",
        "total_visits",
        percent("total_visits", F.sum("total_visits").over(everything)).alias("traffic_share_percent"),
        rounded_ratio("total_visits", F.lit(1), places=1).alias("avg_daily_visits"),
    )


def channel_avg_daily_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True average visits per active day of each (source, medium)."""
    sessions = read_sessions(spark, tables_dir).filter(F.col("visit_date").isNotNull())
    per_channel = sessions.groupBy(
        F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium")
    ).agg(
        F.count_distinct(calendar_date("visit_date")).alias("active_days"),
        F.count(F.lit(1)).alias("total_visits"),
    )
    return per_channel.withColumn(
        "avg_daily_visits", rounded_ratio("total_visits", "active_days", places=1)
    )


def daily_traffic(spark: SparkSession, tables_dir: str, counted: DataFrame | None = None) -> DataFrame:
    """Visitors and visits per calendar day, source and medium."""
    return visits_and_visitors(
        read_sessions(spark, tables_dir) if counted is None else counted,
        [
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            calendar_date("visit_date").alias("visit_date"),
        ],
        "day",
    )


def weekly_traffic(spark: SparkSession, tables_dir: str, counted: DataFrame | None = None) -> DataFrame:
    """Visitors and visits per ISO week, source and medium."""
    grouped = visits_and_visitors(
        read_sessions(spark, tables_dir) if counted is None else counted,
        [
            week_start("visit_date").alias("week_start"),
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
        ],
        "week",
    )
    return grouped.select(
        "week_start",
        F.date_add("week_start", 6).alias("week_end"),
        "utm_source",
        "utm_medium",
        iso_week("week_start").alias("week_number"),
        "unique_visitors",
        "total_visits",
    )


def monthly_traffic(spark: SparkSession, tables_dir: str, counted: DataFrame | None = None) -> DataFrame:
    """Visitors and visits per calendar month, source and medium."""
    grouped = visits_and_visitors(
        read_sessions(spark, tables_dir) if counted is None else counted,
        [
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.trunc(calendar_date("visit_date"), "month").alias("month_start"),
        ],
        "month",
    )
    return grouped.select(
        "utm_source",
        "utm_medium",
        F.month("month_start").alias("month_number"),
        F.year("month_start").alias("year"),
        month_name("month_start").alias("month_name"),
        "unique_visitors",
        "total_visits",
    )


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and visitors by ISO weekday (1 = Monday) and hour of day."""
    sessions = read_sessions(spark, tables_dir).filter(F.col("visit_date").isNotNull())
    grouped = sessions.groupBy(
        iso_weekday("visit_date").alias("weekday"), F.hour("visit_date").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("visitor_id").alias("visitors"),
    )
    return grouped


def lead_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors who left at least one lead."""
    return read_leads(spark, tables_dir).agg(F.count_distinct("visitor_id").alias("unique_lead_authors"))


def click_to_lead_conversion(
    spark: SparkSession, tables_dir: str, counted: DataFrame | None = None, authors: DataFrame | None = None
) -> DataFrame:
    """Lead authors as a percentage of all distinct visitors.

    The lead-author count is a scalar subquery beside the visitor count.
    Lead authors are not matched to visitors, so the rate can pass 100.
    ``authors`` is the result of ``lead_authors``, where a job has it.
    """
    authors = lead_authors(spark, tables_dir) if authors is None else authors
    sessions = read_sessions(spark, tables_dir) if counted is None else counted
    both = sessions.agg(
        distinct_visitors(sessions, "all").alias("total_unique_visitors"),
        authors.scalar().alias("total_lead_authors"),
    )
    return both.withColumn(
        "click_to_lead_conversion_rate", percent("total_lead_authors", "total_unique_visitors")
    )


def lead_to_purchase_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct purchased leads as a percentage of distinct leads, in one scan.

    A lead counts as purchased if any of its exported rows says so under the
    'successfully completed or status 142' rule.
    """
    leads = read_leads(spark, tables_dir)
    totals = leads.agg(
        F.count_distinct("lead_id").alias("total_leads"),
        F.count_distinct(F.when(done_or_won(), F.col("lead_id"))).alias("total_purchases"),
    )
    return totals.withColumn(
        "lead_to_purchase_conversion_rate", percent("total_purchases", "total_leads")
    )


def purchase_rule_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads counted as purchases under each purchase rule the reports use.

    The rules are unpivoted with ``stack`` so the table is scanned once and
    aggregated once, keyed by rule.
    """
    leads = read_leads(spark, tables_dir)
    flags = leads.select(
        "lead_id", "amount", *[rule().alias(name) for name, rule in PURCHASE_RULES.items()]
    )
    stacked = flags.select(
        "lead_id",
        "amount",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("rule"), F.col(name).alias("hit"))
                    for name in PURCHASE_RULES
                ]
            )
        ).alias("r"),
    ).filter(F.col("r.hit"))
    counted = stacked.groupBy(F.col("r.rule").alias("rule")).agg(
        F.count(F.lit(1)).alias("matching_rows"),
        F.count_distinct("lead_id").alias("matching_leads"),
        F.sum("amount").alias("matching_amount"),
    )
    rules = spark.createDataFrame([(name,) for name in PURCHASE_RULES], "rule string")
    return rules.join(counted, "rule", "left").select(
        "rule",
        F.coalesce("matching_rows", F.lit(0)).alias("matching_rows"),
        F.coalesce("matching_leads", F.lit(0)).alias("matching_leads"),
        "matching_amount",
    )


TRAFFIC_TOTALS_SQL = """
SELECT count(*) AS total_visits_count, count(DISTINCT visitor_id) AS unique_visitors_count FROM sessions
"""

VISITORS_BY_SOURCE_SQL = """
SELECT source AS utm_source, count(DISTINCT visitor_id) AS unique_visitors FROM sessions GROUP BY 1
"""

CHANNEL_OVERVIEW_SQL = f"""
SELECT utm_source, utm_medium, unique_visitors, total_visits,
       {S.pct("total_visits", "(SELECT count(*) FROM sessions)")} AS traffic_share_percent,
       CAST(total_visits AS DOUBLE) AS avg_daily_visits
FROM (SELECT source AS utm_source, medium AS utm_medium, count(DISTINCT visitor_id) AS unique_visitors,
             count(*) AS total_visits FROM sessions GROUP BY 1, 2)
"""

CHANNEL_AVG_DAILY_VISITS_SQL = f"""
SELECT *, {S.ratio("total_visits", "active_days", places=1)} AS avg_daily_visits
FROM (SELECT source AS utm_source, medium AS utm_medium,
             count(DISTINCT CAST(visit_date AS DATE)) AS active_days, count(*) AS total_visits
      FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1, 2)
"""

DAILY_TRAFFIC_SQL = """
SELECT source AS utm_source, medium AS utm_medium, CAST(visit_date AS DATE) AS visit_date,
       count(DISTINCT visitor_id) AS unique_visitors, count(*) AS total_visits
FROM sessions GROUP BY 1, 2, 3
"""

WEEKLY_TRAFFIC_SQL = """
SELECT week_start, CAST(week_start + INTERVAL 6 DAY AS DATE) AS week_end, utm_source, utm_medium,
       CAST(weekofyear(week_start) AS INTEGER) AS week_number, unique_visitors, total_visits
FROM (SELECT CAST(date_trunc('week', CAST(visit_date AS DATE)) AS DATE) AS week_start,
             source AS utm_source, medium AS utm_medium,
             count(DISTINCT visitor_id) AS unique_visitors, count(*) AS total_visits
      FROM sessions GROUP BY 1, 2, 3)
"""

MONTHLY_TRAFFIC_SQL = """
SELECT utm_source, utm_medium, CAST(month(m) AS INTEGER) AS month_number, CAST(year(m) AS INTEGER) AS year,
       rpad(strftime(m, '%B'), 9, ' ') AS month_name, unique_visitors, total_visits
FROM (SELECT source AS utm_source, medium AS utm_medium,
             CAST(date_trunc('month', CAST(visit_date AS DATE)) AS DATE) AS m,
             count(DISTINCT visitor_id) AS unique_visitors, count(*) AS total_visits
      FROM sessions GROUP BY 1, 2, 3)
"""

HOURLY_TRAFFIC_PROFILE_SQL = """
SELECT CAST(isodow(visit_date) AS INTEGER) AS weekday, CAST(hour(visit_date) AS INTEGER) AS hour,
       count(*) AS visits, count(DISTINCT visitor_id) AS visitors
FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1, 2
"""

LEAD_AUTHORS_SQL = "SELECT count(DISTINCT visitor_id) AS unique_lead_authors FROM leads"

CLICK_TO_LEAD_CONVERSION_SQL = f"""
SELECT v, a, {S.pct("a", "v")} FROM (
  SELECT (SELECT count(DISTINCT visitor_id) FROM sessions) AS v,
         (SELECT count(DISTINCT visitor_id) FROM leads) AS a)
"""

LEAD_TO_PURCHASE_CONVERSION_SQL = f"""
SELECT t, p, {S.pct("p", "t")} FROM (
  SELECT count(DISTINCT lead_id) AS t,
         count(DISTINCT CASE WHEN {S.DONE_OR_WON} THEN lead_id END) AS p FROM leads)
"""

PURCHASE_RULE_COMPARISON_SQL = f"""
SELECT 'sale_or_142', count(*), count(DISTINCT lead_id), CAST(sum(amount) AS BIGINT) FROM leads WHERE {S.SALE_OR_WON}
UNION ALL
SELECT 'done_or_142', count(*), count(DISTINCT lead_id), CAST(sum(amount) AS BIGINT) FROM leads WHERE {S.DONE_OR_WON}
UNION ALL
SELECT 'sale_only', count(*), count(DISTINCT lead_id), CAST(sum(amount) AS BIGINT) FROM leads WHERE {S.SALE_ONLY}
"""
