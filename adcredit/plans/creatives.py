"""Comparison of the ad creatives of each campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.functions.rules import is_paid
from adcredit.operators.spend import UTM
from adcredit.plans import sqltext as S
from adcredit.sources import read_leads, read_sessions


def ad_creative_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign and creative, how many of its visitors leave a lead, against the campaign's other creatives.

    A visitor belongs to the creative of its earliest click in the campaign, so
    the groups do not overlap and a two-sample z score applies.
    """
    usable = is_paid() & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull() & F.col("content").isNotNull()
    clicks = (
        read_sessions(spark, tables_dir)
        .where(usable)
        .groupBy(
            "visitor_id",
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
        )
        .agg(F.min(F.struct("visit_date", "content")).alias("click"))
    )
    last_leads = (
        read_leads(spark, tables_dir)
        .where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.max("created_at").alias("last_lead"))
    )
    per_creative = (
        clicks.join(last_leads, "visitor_id", "left")
        .groupBy(*UTM, F.col("click.content").alias("utm_content"))
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count(F.when(F.col("last_lead") >= F.col("click.visit_date"), 1)).alias("converted"),
        )
    )
    campaign = Window.partitionBy(*UTM)
    all_visitors, all_converted = F.sum("visitors").over(campaign), F.sum("converted").over(campaign)
    rest = F.nullif(all_visitors - F.col("visitors"), F.lit(0))
    compared = per_creative.select(
        "*",
        (F.col("converted") / F.col("visitors")).alias("conversion_rate"),
        ((all_converted - F.col("converted")) / rest).alias("rest_rate"),
        (all_converted / all_visitors).alias("p"),
        (1 / F.col("visitors") + 1 / rest).alias("spread"),
    )
    error = F.nullif(F.sqrt(F.col("p") * (1 - F.col("p")) * F.col("spread")), F.lit(0.0))
    return compared.withColumn("z_score", (F.col("conversion_rate") - F.col("rest_rate")) / error).drop("p", "spread")


AD_CREATIVE_COMPARISON_SQL = f"""
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY visitor_id, source, medium, campaign ORDER BY visit_date, content) AS k
  FROM sessions WHERE {S.PAID} AND visitor_id IS NOT NULL AND visit_date IS NOT NULL AND content IS NOT NULL),
v AS (
  SELECT source, medium, campaign, content, EXISTS (
    SELECT 1 FROM leads l WHERE l.visitor_id = c.visitor_id AND l.created_at >= c.visit_date) AS won
  FROM c WHERE k = 1),
g AS (SELECT source, medium, campaign, content, count(*) AS n, count(*) FILTER (WHERE won) AS w FROM v GROUP BY ALL),
r AS (
  SELECT a.*, sum(b.n) AS rn, sum(b.w) AS rw FROM g a LEFT JOIN g b
    ON a.source IS NOT DISTINCT FROM b.source AND a.medium = b.medium
   AND a.campaign IS NOT DISTINCT FROM b.campaign AND a.content <> b.content
  GROUP BY ALL)
SELECT source, medium, campaign, content, n, w, w / n, rw / rn,
       CASE WHEN rn > 0 AND w + rw > 0 AND w + rw < n + rn
            THEN (w / n - rw / rn) / sqrt((w + rw) / (n + rn) * (1 - (w + rw) / (n + rn)) * (1 / n + 1 / rn)) END
FROM r
"""
