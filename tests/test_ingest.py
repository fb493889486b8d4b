"""Loading, storing and exporting: schema checks, quarantine, reruns, CSV round trips."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from adcredit.plans import dashboard, ingest
from adcredit.plans.attribution import ATTRIBUTION_SCHEMA
from adcredit.sources import SchemaMismatchError, read_sessions
from adcredit.sources.sinks import export_csv, read_csv, read_csv_text


def test_ingest_sessions_quarantines_and_conserves_rows(spark, odd_dir):
    stored = ingest.ingest_sessions(spark, odd_dir)
    total = read_sessions(spark, odd_dir).count()
    quarantine = spark.read.parquet(
        spark.conf.get("spark.sql.warehouse.dir") + "/adcredit/sessions_quarantine"
    )
    assert stored.count() + quarantine.count() == total
    assert quarantine.filter(F.col("failed_rule").isNull()).count() == 0
    assert stored.filter(F.col("visitor_id").isNull() | F.col("visit_date").isNull()).count() == 0


def test_ingest_rerun_replaces(spark, odd_dir):
    first = ingest.ingest_ad_spend(spark, odd_dir).count()
    second = ingest.ingest_ad_spend(spark, odd_dir).count()
    assert first == second


def test_schema_mismatch_fails_before_running(spark, scratch):
    bad = str(scratch / "bad_tables")
    spark.createDataFrame([("v", "2025-01-01")], "visitor_id string, visit_date string").write.mode(
        "overwrite"
    ).parquet(bad + "/sessions.parquet")
    with pytest.raises(SchemaMismatchError):
        read_sessions(spark, bad)


def test_csv_round_trip_keeps_odd_values(spark):
    rows = [
        # Made-up rows for the test: blanks, an empty string, commas, quotes, Cyrillic, NULLs.
        ("v1", dt.datetime(2025, 1, 1, 10, 0, 0, 123000), "vk ", "", 'a,"b"', "00012345",
         dt.datetime(2025, 1, 2, 0, 0), 10, "Успешная продажа", 142),
        ("v2", None, None, "cpc", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ATTRIBUTION_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    export_csv(df, path)
    back = read_csv(spark, path, ATTRIBUTION_SCHEMA).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    text = {r.visitor_id: r for r in read_csv_text(spark, path, ATTRIBUTION_SCHEMA.fieldNames()).collect()}
    assert text["v1"].visit_date == "2025-01-01 10:00:00.123"
    assert text["v1"].lead_id == "00012345"
    assert text["v2"].amount is None


def test_dashboard_refresh_stores_twelve_tables(spark, sf001):
    summary = {r.table_name: r.rows for r in dashboard.dashboard_refresh(spark, sf001).collect()}
    assert len(summary) == 12
    assert summary["traffic_totals"] == 1
    assert all(n >= 1 for n in summary.values())
