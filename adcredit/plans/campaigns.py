"""Campaign performance: attributed funnel beside the complete ad spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcredit.functions.dates import calendar_date, day_key, month_start, week_start
from adcredit.functions.numbers import percent, rounded_ratio
from adcredit.operators.attribution import attribute_one_lead, last_visit_per_visitor
from adcredit.operators.funnel import FUNNEL_MEASURES, funnel_with_spend
from adcredit.operators.spend import UTM, daily_ad_spend, sum_spend_by_day, tag_platforms
from adcredit.plans import sqltext as S
from adcredit.sources import read_ads, read_leads, read_sessions
from adcredit.sources.sinks import check_csv, checkpoint_dir, export_csv, output_path, read_csv, read_csv_text, store

DAILY_COLUMNS = [*UTM, "visit_date", *FUNNEL_MEASURES]

DAILY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in [*UTM, "visit_date"]]
    + [T.StructField(c, T.LongType()) for c in FUNNEL_MEASURES]
)


def daily_campaign_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily campaign performance as a lazy plan (day as 'yyyy-MM-dd' text)."""
    attributed = attribute_one_lead(read_sessions(spark, tables_dir), read_leads(spark, tables_dir))
    merged = funnel_with_spend(attributed, read_ads(spark, tables_dir), calendar_date, "day")
    return merged.select(*UTM, day_key("day").alias("visit_date"), *FUNNEL_MEASURES)


def daily_campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed visitors, leads, purchases and revenue beside all spend, per day and UTM.

    Attribution is last paid click with the earliest qualifying lead; spend
    is every line of both platforms.  Stored as the ``daily_campaign_performance``
    table and returned from it.
    """
    return store(spark, daily_campaign_rows(spark, tables_dir), "daily_campaign_performance")


def top_order() -> list:
    """Largest revenue first; the day and tags make the order total."""
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
    ]


def daily_campaign_performance_top15(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen highest-revenue days of a campaign, exported as one CSV file."""
    top = daily_campaign_rows(spark, tables_dir).orderBy(*top_order()).limit(15)
    path = output_path(spark, "daily_campaign_performance_top15_csv")
    export_csv(top, path, single_file=True)
    return read_csv(spark, path, DAILY_SCHEMA).orderBy(*top_order())


def daily_campaign_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole daily campaign table as a CSV folder; return it read back as text.

    Files are written in parallel, one per task.  All rows are read back with
    the explicit schema and compared with those written.
    """
    path = output_path(spark, "daily_campaign_performance_csv")
    checkpoint_dir(spark)
    rows = daily_campaign_rows(spark, tables_dir).checkpoint()
    export_csv(rows, path)
    check_csv(path, rows, DAILY_SCHEMA)
    return read_csv_text(spark, path, DAILY_COLUMNS)


def campaign_daily_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit, ROI and unit costs per visit day and UTM triple, with complete spend.

    Missing counts, revenue and cost become 0; ratios are NULL when their
    divisor is zero or negative.
    """
    daily = daily_campaign_rows(spark, tables_dir)
    filled = daily.select(*UTM, "visit_date", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in FUNNEL_MEASURES])
    return filled.withColumn("profit", F.col("revenue") - F.col("total_cost")).withColumns(
        {
            "roi": percent("profit", "total_cost", positive_only=True),
            "cpu": rounded_ratio("total_cost", "visitors_count", positive_only=True),
            "cpl": rounded_ratio("total_cost", "leads_count", positive_only=True),
            "cppu": rounded_ratio("total_cost", "purchases_count", positive_only=True),
        }
    )


def weekly_campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed funnel beside all spend per ISO week (its Monday) and UTM triple."""
    attributed = attribute_one_lead(read_sessions(spark, tables_dir), read_leads(spark, tables_dir))
    merged = funnel_with_spend(attributed, read_ads(spark, tables_dir), week_start, "week_start")
    return merged.select("week_start", *UTM, *FUNNEL_MEASURES)


def monthly_source_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly funnel, complete spend, profit and ROI per traffic source.

    Summing daily rows to months equals bucketing the same rows by month, so
    the plan aggregates once, straight to (month, source).
    """
    attributed = attribute_one_lead(read_sessions(spark, tables_dir), read_leads(spark, tables_dir))
    monthly = funnel_with_spend(attributed, read_ads(spark, tables_dir), month_start, "month_start")
    by_source = monthly.groupBy("month_start", "utm_source").agg(
        F.coalesce(F.sum("visitors_count"), F.lit(0)).alias("visitors"),
        F.coalesce(F.sum("leads_count"), F.lit(0)).alias("leads"),
        F.coalesce(F.sum("purchases_count"), F.lit(0)).alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("total_cost"), F.lit(0)).alias("cost"),
    )
    return by_source.withColumn("profit", F.col("revenue") - F.col("cost")).withColumn(
        "roi", percent("profit", "cost", positive_only=True)
    )


def ad_spend_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per day, UTM triple and platform."""
    return daily_ad_spend(read_ads(spark, tables_dir))


def daily_spend_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend of both platforms added together per day and UTM triple."""
    return sum_spend_by_day(read_ads(spark, tables_dir)).select(
        "spend_date", *UTM, "total_cost"
    )


def spend_without_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend on (day, UTM) keys that no visitor's last paid visit has.

    Keys compare NULL-safe (NULL equals NULL).  The anti-join uses the
    null-safe equality as an equi-join key, so it stays a hash or sort-merge
    join rather than a nested loop.
    """
    touched = (
        last_visit_per_visitor(read_sessions(spark, tables_dir))
        .select(calendar_date("visit_date").alias("t_date"), *[F.col(c).alias("t_" + c) for c in UTM])
        .distinct()
    )
    spend = (
        tag_platforms(read_ads(spark, tables_dir))
        .groupBy(F.col("campaign_date").alias("spend_date"), *UTM)
        .agg(F.sum("daily_spent").alias("total_cost"), F.count(F.lit(1)).alias("lines"))
    )
    cond = spend["spend_date"].eqNullSafe(touched["t_date"])
    for c in UTM:
        cond = cond & spend[c].eqNullSafe(touched["t_" + c])
    return spend.join(touched, cond, "left_anti")


def campaign_spend_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and cumulative spend per UTM triple, with the share of its total.

    The running sum is a window over one triple's days, a few hundred rows
    per key after the daily aggregate, so the window never sees raw lines.
    """
    daily = sum_spend_by_day(read_ads(spark, tables_dir)).withColumnRenamed("total_cost", "day_spend")
    by_triple = Window.partitionBy(*UTM)
    running = by_triple.orderBy(F.col("spend_date").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = daily.withColumns(
        {
            "cumulative_spend": F.sum("day_spend").over(running),
            "triple_total": F.sum("day_spend").over(by_triple),
        }
    )
    return out.select(
        *UTM,
        "spend_date",
        "day_spend",
        "cumulative_spend",
        percent("cumulative_spend", "triple_total").alias("share_percent"),
    )


DAILY_CAMPAIGN_PERFORMANCE_SQL = f"""
SELECT utm_source, utm_medium, utm_campaign, strftime(day, '%Y-%m-%d') AS visit_date,
       visitors_count, total_cost, leads_count, purchases_count, revenue
FROM ({S.funnel_with_spend("CAST(visit_date AS DATE)", "campaign_date", "day")})
"""

DAILY_CAMPAIGN_PERFORMANCE_TOP15_SQL = f"""
SELECT * FROM ({DAILY_CAMPAIGN_PERFORMANCE_SQL})
ORDER BY revenue DESC NULLS LAST, visit_date ASC NULLS LAST, visitors_count DESC NULLS LAST,
         utm_source, utm_medium, utm_campaign
LIMIT 15
"""

DAILY_CAMPAIGN_CSV_EXPORT_SQL = f"""
SELECT utm_source, utm_medium, utm_campaign, visit_date,
       CAST(visitors_count AS VARCHAR), CAST(total_cost AS VARCHAR), CAST(leads_count AS VARCHAR),
       CAST(purchases_count AS VARCHAR), CAST(revenue AS VARCHAR)
FROM ({DAILY_CAMPAIGN_PERFORMANCE_SQL})
"""

CAMPAIGN_DAILY_ROI_SQL = f"""
SELECT *, revenue - total_cost AS profit,
       {S.pct("revenue - total_cost", "total_cost", positive_only=True)} AS roi,
       {S.ratio("total_cost", "visitors_count", positive_only=True)} AS cpu,
       {S.ratio("total_cost", "leads_count", positive_only=True)} AS cpl,
       {S.ratio("total_cost", "purchases_count", positive_only=True)} AS cppu
FROM (
  SELECT utm_source, utm_medium, utm_campaign, visit_date,
         coalesce(visitors_count, 0) AS visitors_count, coalesce(total_cost, 0) AS total_cost,
         coalesce(leads_count, 0) AS leads_count, coalesce(purchases_count, 0) AS purchases_count,
         coalesce(revenue, 0) AS revenue
  FROM ({DAILY_CAMPAIGN_PERFORMANCE_SQL})
)
"""

WEEKLY_CAMPAIGN_PERFORMANCE_SQL = f"""
SELECT week_start, utm_source, utm_medium, utm_campaign,
       visitors_count, total_cost, leads_count, purchases_count, revenue
FROM ({S.funnel_with_spend("CAST(date_trunc('week', CAST(visit_date AS DATE)) AS DATE)",
                           "CAST(date_trunc('week', campaign_date) AS DATE)", "week_start")})
"""

MONTHLY_SOURCE_ECONOMICS_SQL = f"""
SELECT month_start, utm_source, visitors, leads, purchases, revenue, cost,
       revenue - cost AS profit, {S.pct("revenue - cost", "cost", positive_only=True)} AS roi
FROM (
  SELECT CAST(date_trunc('month', CAST(day AS DATE)) AS DATE) AS month_start, utm_source,
         CAST(coalesce(sum(visitors_count), 0) AS BIGINT) AS visitors,
         CAST(coalesce(sum(leads_count), 0) AS BIGINT) AS leads,
         CAST(coalesce(sum(purchases_count), 0) AS BIGINT) AS purchases,
         CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue,
         CAST(coalesce(sum(total_cost), 0) AS BIGINT) AS cost
  FROM ({S.funnel_with_spend("CAST(visit_date AS DATE)", "campaign_date", "day")})
  GROUP BY ALL
)
"""

AD_SPEND_BY_PLATFORM_SQL = f"""
SELECT campaign_date AS spend_date, utm_source, utm_medium, utm_campaign, ad_platform,
       CAST(sum(daily_spent) AS BIGINT) AS daily_spent
FROM {S.ALL_SPEND}
GROUP BY ALL
"""

DAILY_SPEND_TOTAL_SQL = f"""
SELECT campaign_date AS spend_date, utm_source, utm_medium, utm_campaign,
       CAST(sum(daily_spent) AS BIGINT) AS total_cost
FROM {S.ALL_SPEND}
GROUP BY ALL
"""

SPEND_WITHOUT_TRAFFIC_SQL = f"""
SELECT s.* FROM (
  SELECT campaign_date AS spend_date, utm_source, utm_medium, utm_campaign,
         CAST(sum(daily_spent) AS BIGINT) AS total_cost, count(*) AS lines
  FROM {S.ALL_SPEND} GROUP BY ALL
) s
WHERE NOT EXISTS (
  SELECT 1 FROM ({S.last_visit(S.PAID)}) t
  WHERE CAST(t.visit_date AS DATE) IS NOT DISTINCT FROM s.spend_date
    AND t.utm_source IS NOT DISTINCT FROM s.utm_source
    AND t.utm_medium IS NOT DISTINCT FROM s.utm_medium
    AND t.utm_campaign IS NOT DISTINCT FROM s.utm_campaign
)
"""

CAMPAIGN_SPEND_PACING_SQL = f"""
SELECT utm_source, utm_medium, utm_campaign, spend_date, day_spend, cumulative_spend,
       {S.pct("cumulative_spend", "triple_total")} AS share_percent
FROM (
  SELECT *,
         CAST(sum(day_spend) OVER (PARTITION BY utm_source, utm_medium, utm_campaign
                                   ORDER BY spend_date ASC NULLS FIRST
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS cumulative_spend,
         sum(day_spend) OVER (PARTITION BY utm_source, utm_medium, utm_campaign) AS triple_total
  FROM (
    SELECT campaign_date AS spend_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS day_spend
    FROM {S.ALL_SPEND} GROUP BY ALL
  )
)
"""
