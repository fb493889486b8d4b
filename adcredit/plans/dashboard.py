"""The twelve dashboard reports as one job: stored as tables, or exported as CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcredit.operators.funnel import cost_funnel
from adcredit.operators.traffic import count_new_visitors
from adcredit.plans import economics, traffic
from adcredit.plans.campaigns import ad_spend_by_platform
from adcredit.sources import read_sessions
from adcredit.sources.sinks import checkpoint_dir, export_csv, output_path, read_csv_text, store

# Columns each report is sorted by, all descending with missing values first.
REPORT_ORDER = {
    "traffic_totals": [],
    "visitors_by_source": ["unique_visitors"],
    "channel_overview": ["unique_visitors"],
    "daily_traffic": ["visit_date", "total_visits"],
    "weekly_traffic": ["week_start", "total_visits"],
    "monthly_traffic": ["total_visits"],
    "lead_authors": [],
    "click_to_lead_conversion": [],
    "lead_to_purchase_conversion": [],
    "ad_spend_by_platform": ["spend_date", "daily_spent"],
    "source_roi": ["total_profit"],
    "campaign_profit": ["total_profit"],
}

# Decimal places of fractional columns, where not two.
PLACES = {"avg_daily_visits": 1}


def dashboard_reports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every report in its own order.

    Visits are counted once for the seven reports on traffic, and attributed once for the two on profit.
    """
    checkpoint_dir(spark)
    counted = count_new_visitors(read_sessions(spark, tables_dir)).checkpoint()
    authors = traffic.lead_authors(spark, tables_dir).checkpoint()
    funnel = cost_funnel(economics.costed_visits(spark, tables_dir)).checkpoint()
    reports = {
        "traffic_totals": traffic.traffic_totals(spark, tables_dir, counted),
        "visitors_by_source": traffic.visitors_by_source(spark, tables_dir, counted),
        "channel_overview": traffic.channel_overview(spark, tables_dir, counted),
        "daily_traffic": traffic.daily_traffic(spark, tables_dir, counted),
        "weekly_traffic": traffic.weekly_traffic(spark, tables_dir, counted),
        "monthly_traffic": traffic.monthly_traffic(spark, tables_dir, counted),
        "lead_authors": authors,
        "click_to_lead_conversion": traffic.click_to_lead_conversion(spark, tables_dir, counted, authors),
        "lead_to_purchase_conversion": traffic.lead_to_purchase_conversion(spark, tables_dir),
        "ad_spend_by_platform": ad_spend_by_platform(spark, tables_dir),
        "source_roi": economics.roi_by_source(funnel),
        "campaign_profit": economics.profit_by_campaign(funnel),
    }
    return {
        name: report.orderBy(*map(F.desc_nulls_first, REPORT_ORDER[name])) if REPORT_ORDER[name] else report
        for name, report in reports.items()
    }


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the twelve dashboard reports and store each as its own table.

    Returns one row per stored table with its name, location and row count,
    counted from the stored files.
    """
    summaries = []
    for name, report in dashboard_reports(spark, tables_dir).items():
        stored = store(spark, report, f"dashboard/{name}")
        summaries.append(
            stored.agg(
                F.lit(name).alias("table_name"),
                F.lit(output_path(spark, f"dashboard/{name}")).alias("location"),
                F.count(F.lit(1)).alias("rows"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def _rank_value(column: str, kind: T.DataType) -> F.Column:
    """The whole-number order of a column read back as text."""
    return F.unix_date(F.col(column).cast("date")).cast("long") if isinstance(kind, T.DateType) else F.col(column).cast("long")


def dashboard_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each dashboard report as a CSV folder in the report's order; return all lines read back.

    A folder's files continue each other in name order, each with a header.
    ``position`` is 1 plus the lines that must stand before a line; ties share it.
    """
    lines = []
    for name, report in dashboard_reports(spark, tables_dir).items():
        path = output_path(spark, f"dashboard_csv/{name}")
        plain = {
            f.name: F.col(f.name).cast(T.DecimalType(38, PLACES.get(f.name, 2)))
            for f in report.schema.fields
            if isinstance(f.dataType, T.DoubleType)
        }
        export_csv(report.withColumns(plain) if plain else report, path)
        keys = [_rank_value(c, report.schema[c].dataType) for c in REPORT_ORDER[name]] or [F.lit(0)]
        lines.append(
            read_csv_text(spark, path, report.columns).select(
                F.lit(name).alias("report"),
                F.rank().over(Window.orderBy(*[k.desc_nulls_first() for k in keys])).cast("long").alias("position"),
                F.array(*report.columns).alias("fields"),
            )
        )
    return reduce(DataFrame.unionByName, lines)
