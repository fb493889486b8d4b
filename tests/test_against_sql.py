"""Every job that has a plain-SQL statement beside it matches that statement.

The statements run on DuckDB over the same Parquet files, both at scale
(sf0.01) and on the odd-rows copy of the tables (NULLs, repeats, variants).
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import check_against_sql

JOBS = {
    "adcredit.plans.campaigns": [
        "daily_campaign_performance",
        "daily_campaign_performance_top15",
        "daily_campaign_csv_export",
        "campaign_daily_roi",
        "weekly_campaign_performance",
        "monthly_source_economics",
        "ad_spend_by_platform",
        "daily_spend_total",
        "spend_without_traffic",
        "campaign_spend_pacing",
    ],
    "adcredit.plans.traffic": [
        "traffic_totals",
        "visitors_by_source",
        "channel_overview",
        "channel_avg_daily_visits",
        "daily_traffic",
        "weekly_traffic",
        "monthly_traffic",
        "hourly_traffic_profile",
        "lead_authors",
        "click_to_lead_conversion",
        "lead_to_purchase_conversion",
        "purchase_rule_comparison",
    ],
    "adcredit.plans.economics": [
        "attributed_visits_with_cost",
        "campaign_cost_funnel",
        "source_roi",
        "campaign_profit",
        "spend_reconciliation",
    ],
    "adcredit.plans.leads": [
        "lead_status_conflicts",
        "lead_current_state",
        "repeat_buyers",
        "unattributed_leads",
        "visitor_profile",
    ],
    "adcredit.plans.analysis": [
        "paid_rule_disagreement",
        "utm_tag_variants",
        "top_visitors",
        "lead_latency_by_source",
        "weekly_cohort_conversion",
        "new_vs_returning_daily",
        "source_overlap",
        "week_over_week_traffic",
        "top_campaigns_per_week",
        "revenue_by_lead_date",
        "lead_outcome_by_source",
        "bot_filtered_daily_traffic",
        "spend_anomaly_days",
        "data_quality_summary",
    ],
    "adcredit.plans.ingest": [
        "ingest_sessions",
        "ingest_ad_spend",
        "last_paid_click_csv_export",
    ],
    "adcredit.streaming.jobs": [
        "sessions_stream_append",
        "stream_daily_traffic",
        "stream_spend_totals",
        "leads_stream_upsert",
        "stream_last_paid_click",
        "stream_visit_journeys",
    ],
    "adcredit.plans.multitouch": [
        "linear_touch_attribution",
        "time_decay_attribution",
        "conversion_paths",
        "shapley_source_attribution",
        "visit_journeys",
    ],
}

CASES = [(module, name) for module, names in JOBS.items() for name in names]


@pytest.mark.parametrize("module,name", CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, module, name, which):
    mod = importlib.import_module(module)
    tables_dir = str(data_root / which)
    check_against_sql(
        getattr(mod, name)(spark, tables_dir), tables_dir, getattr(mod, name.upper() + "_SQL"), name
    )
