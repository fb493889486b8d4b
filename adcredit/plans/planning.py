"""Planning jobs: next weeks' visits per channel, spend response and budget per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date
from adcredit.operators.budget import expected_revenue, revenue_curves, split_budget
from adcredit.operators.planning import FORECAST_SCHEMA, forecast_daily_visits, last_busy_day, response_curves
from adcredit.operators.spend import UTM
from adcredit.plans.campaigns import daily_campaign_rows
from adcredit.sources import read_sessions
from adcredit.sources.sinks import checkpoint_dir, output_path, store, write_table


def daily_visits_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily visits per source and medium for the four weeks after the last visit day.

    Visits are counted per day and channel by Spark and the counts are
    stored (one row per channel and day, small next to the visits), so the
    last visit day and the fit both read that table instead of scanning the
    visits twice.  Each channel's whole history is fitted in its own
    group.  The forecast is stored.
    """
    sessions = read_sessions(spark, tables_dir)
    daily = (
        sessions.filter(F.col("visit_date").isNotNull())
        .groupBy(
            calendar_date("visit_date").alias("day"),
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
        )
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    daily = write_table(daily, output_path(spark, "daily_visits_forecast/daily_counts"))
    end = last_busy_day(daily)
    if end is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    return store(spark, forecast_daily_visits(daily, end), "daily_visits_forecast")


def spend_response_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTM triple: how attributed revenue responds to daily spend, and where to shift budget.

    Points are the days of daily campaign performance with spend; a day
    without attributed revenue counts as zero revenue.  The curves are stored.
    """
    rows = daily_campaign_rows(spark, tables_dir)
    points = rows.filter(F.col("total_cost") > 0).select(
        *UTM,
        F.col("total_cost").alias("spend"),
        F.coalesce(F.col("revenue"), F.lit(0)).alias("revenue"),
    )
    return store(spark, response_curves(points, UTM), "spend_response_curves")


def campaign_days(rows: DataFrame) -> tuple[DataFrame, int]:
    """Spend and revenue of each advertised campaign on the days with ad spend lines, and the number of those days.

    ``rows`` is a stored daily campaign table.  A day without a row had neither.
    """
    lines = rows.where(F.col("total_cost").isNotNull())
    days = lines.select("visit_date").distinct()
    campaigns = lines.select(*[F.col(c).alias(f"_{c}") for c in UTM]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in UTM]
    points = rows.join(days, "visit_date", "left_semi").join(campaigns, same, "left_semi")
    measures = {"spend": "total_cost", "revenue": "revenue"}
    return points.select(*UTM, *[F.coalesce(F.col(c), F.lit(0)).alias(m) for m, c in measures.items()]), days.count()


def budget_reallocation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTM triple: the daily spend at which the present budget is expected to bring most revenue.

    The daily campaign table is stored first, as the fit reads it several times.
    The plan is stored as well.
    """
    checkpoint_dir(spark)
    rows = write_table(daily_campaign_rows(spark, tables_dir), output_path(spark, "budget_reallocation_plan/campaign_days"))
    points, days = campaign_days(rows)
    plan = split_budget(revenue_curves(points, UTM, max(days, 1)))
    return store(
        spark,
        plan.select(
            *UTM,
            F.col("current").alias("current_daily_spend"),
            F.col("revenue").alias("observed_revenue"),
            (F.col("floor") + F.col("slope") * F.col("response")).alias("fitted_revenue"),
            F.col("suggested").alias("suggested_daily_spend"),
            expected_revenue(F.col("current")).alias("current_revenue"),
            expected_revenue(F.col("suggested")).alias("suggested_revenue"),
            F.col("marginal").alias("marginal_revenue"),
        ),
        "budget_reallocation_plan/plan",
    )
