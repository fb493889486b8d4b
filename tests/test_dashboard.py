"""Exported dashboard files hold every report's rows in its order."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date, month_start, week_start
from adcredit.operators.traffic import count_new_visitors, visits_and_visitors
from adcredit.plans import dashboard
from adcredit.sources.schemas import SESSIONS_SCHEMA
from adcredit.sources.sinks import output_path


def _text(name, value):
    if value is None:
        return None
    return f"{value:.{dashboard.PLACES.get(name, 2)}f}" if isinstance(value, float) else str(value)


def test_csv_lines_equal_the_reports(spark, odd_dir):
    got = {}
    for r in dashboard.dashboard_csv_export(spark, odd_dir).collect():
        got.setdefault(r.report, Counter())[(r.position, tuple(r.fields))] += 1
    reports = dashboard.dashboard_reports(spark, odd_dir)
    assert set(got) == set(reports) == set(dashboard.REPORT_ORDER)
    for name, report in reports.items():
        rows = report.collect()
        keys = [tuple((r[c] is None, r[c]) for c in dashboard.REPORT_ORDER[name]) for r in rows]
        assert keys == sorted(keys, reverse=True)
        first = {}
        for i, k in enumerate(keys, start=1):
            first.setdefault(k, i)
        expected = Counter(
            (first[k], tuple(_text(c, r[c]) for c in report.columns)) for k, r in zip(keys, rows)
        )
        assert got[name] == expected, name

        position = {}
        for place, fields in expected:
            position[tuple(v or "" for v in fields)] = place
        files = sorted(Path(output_path(spark, f"dashboard_csv/{name}").removeprefix("file:")).glob("part-*.csv"))
        places = []
        for file in files:
            with file.open(encoding="utf-8", newline="") as lines:
                header, *written = csv.reader(lines)
                assert header == report.columns
                places += [position[tuple(line)] for line in written]
        assert len(places) == len(rows) and places == sorted(places), name


def test_reports_share_one_reading_of_the_visits(spark, odd_dir):
    reports = dashboard.dashboard_reports(spark, odd_dir)
    assert [name for name, r in reports.items() if any("sessions" in file for file in r.inputFiles())] == []


# Made-up visits: repeated rows, missing values, and a week (29 May to 4 June) that lies in two months.
VISITS = [
    ("v1", datetime(2023, 5, 31, 10), "vk", "cpc", None, None),
    ("v1", datetime(2023, 5, 31, 10), "vk", "cpc", None, None),
    ("v1", datetime(2023, 6, 1, 10), "vk", "cpc", None, None),
    ("v1", datetime(2023, 6, 5, 10), "vk", "cpm", None, None),
    ("v1", None, "vk", "cpc", None, None),
    ("v1", datetime(2023, 6, 1, 9), None, None, None, None),
    ("v1", None, None, None, None, None),
    ("v2", datetime(2023, 6, 1, 9), "vk", None, None, None),
    ("v2", datetime(2023, 6, 2, 9), "vk", "cpc", None, None),
    ("", datetime(2023, 6, 2, 9), "", "cpc", None, None),
    (None, datetime(2023, 6, 2, 9), "vk", "cpc", None, None),
    (None, None, None, "cpc", None, None),
]


@pytest.mark.parametrize("visits", [VISITS, []])
def test_shared_counts_equal_distinct_counts(spark, visits):
    sessions = spark.createDataFrame(visits, SESSIONS_SCHEMA)
    channel = [F.col("source"), F.col("medium")]
    keys = {
        "all": [],
        "source": channel[:1],
        "channel": channel,
        "month": [*channel, month_start("visit_date").alias("start")],
        "week": [*channel, week_start("visit_date").alias("start")],
        "day": [*channel, calendar_date("visit_date").alias("day")],
    }
    for group, by in keys.items():
        direct, shared = (
            Counter(visits_and_visitors(rows, by, group).collect()) for rows in (sessions, count_new_visitors(sessions))
        )
        assert shared == direct, group
