"""Attributed funnel beside spend."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.functions.rules import sale_or_won, sale_only
from adcredit.operators.spend import UTM, tag_platforms

FUNNEL_MEASURES = ["visitors_count", "total_cost", "leads_count", "purchases_count", "revenue"]


def funnel_with_spend(
    attributed: DataFrame,
    ads: dict[str, DataFrame],
    period: Callable[[Column], Column],
    period_name: str,
    won: Callable[..., Column] = sale_or_won,
) -> DataFrame:
    """Attributed funnel and all spend per (period, UTM triple), in one aggregate.

    ``attributed`` has one row per visitor (and at most one lead).  Visit rows
    are bucketed by the period of visit_date, spend lines by the period of
    campaign_date, and both are unioned and aggregated once: a single
    shuffle of partial aggregates, with NULL keys matching NULL keys as in a
    GROUP BY.  A side missing from a key leaves its measures NULL:
    visitor/lead counts are NULL unless the key has a visit row, and
    total_cost is NULL unless it has a spend line.
    """
    visits = attributed.select(
        period(F.col("visit_date")).alias(period_name),
        *UTM,
        F.col("visitor_id"),
        F.col("lead_id"),
        F.when(won(), 1).otherwise(0).alias("purchase"),
        F.col("amount"),
        F.lit(1).alias("visit_row"),
        F.lit(None).cast("long").alias("spent"),
    )
    spend = tag_platforms(ads).select(
        period(F.col("campaign_date")).alias(period_name),
        *UTM,
        F.lit(None).cast("string").alias("visitor_id"),
        F.lit(None).cast("string").alias("lead_id"),
        F.lit(None).cast("int").alias("purchase"),
        F.lit(None).cast("long").alias("amount"),
        F.lit(None).cast("int").alias("visit_row"),
        F.col("daily_spent").alias("spent"),
    )
    has_visits = F.count("visit_row") > 0
    return (
        visits.unionByName(spend)
        .groupBy(period_name, *UTM)
        .agg(
            F.when(has_visits, F.count("visitor_id")).alias("visitors_count"),
            F.sum("spent").alias("total_cost"),
            F.when(has_visits, F.count("lead_id")).alias("leads_count"),
            F.sum("purchase").cast("long").alias("purchases_count"),
            F.sum("amount").alias("revenue"),
        )
    )


def cost_funnel(costed: DataFrame) -> DataFrame:
    """Funnel per UTM triple and attached cost value (the dashboard's grain).

    The rows have one visitor each, so counting visitor_id equals counting
    distinct visitors and needs no distinct aggregation; lead ids may repeat
    across visitors, so they are counted distinct.
    """
    return costed.groupBy(*UTM, "cost").agg(
        F.count("visitor_id").alias("visitors_cnt"),
        F.count_distinct("lead_id").alias("leads_cnt"),
        F.count(F.when(sale_only(), 1)).alias("purchases_cnt"),
        F.sum("amount").alias("revenue_amt"),
    )


def rollup_cost_funnel(funnel: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the per-(UTM, cost) funnel to ``keys``; each cost value counts once."""
    return funnel.groupBy(*keys).agg(
        F.sum("visitors_cnt").alias("total_visitors"),
        F.sum("cost").alias("total_cost"),
        F.sum("leads_cnt").alias("total_leads"),
        F.sum("purchases_cnt").alias("total_purchases"),
        F.sum("revenue_amt").alias("total_revenue"),
    )
