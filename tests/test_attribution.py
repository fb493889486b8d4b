"""Attribution jobs against their SQL statements, at scale and on odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adcredit.operators.attribution import attribute_all_leads, attribute_one_lead
from adcredit.plans import attribution as A
from adcredit.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA
from tests.conftest import check_against_sql

JOBS = [
    "last_paid_click",
    "last_paid_click_one_lead",
    "last_non_organic_touch",
    "first_paid_click_attribution",
    "last_paid_click_top10",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_sf001(spark, sf001, name):
    check_against_sql(getattr(A, name)(spark, sf001), sf001, getattr(A, name.upper() + "_SQL"), name)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_odd(spark, odd_dir, name):
    check_against_sql(getattr(A, name)(spark, odd_dir), odd_dir, getattr(A, name.upper() + "_SQL"), name)


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture()
def tiny(spark):
    sessions = spark.createDataFrame(
        [
            # v1: two paid visits; the later one wins, the earlier lead is lost.
            ("v1", ts("2025-01-01 10:00:00"), "vk", "cpc", "a", None),
            ("v1", ts("2025-01-03 10:00:00"), "yandex", "cpc", "b", None),
            ("v1", ts("2025-01-04 10:00:00"), "google", "organic", None, None),
            # v2: tie on the date, the smaller source wins.
            ("v2", ts("2025-01-02 09:00:00"), "yandex", "cpm", "c", None),
            ("v2", ts("2025-01-02 09:00:00"), "vk", "cpm", "c", None),
            # v3: NULL date counts as the latest paid visit and matches no lead.
            ("v3", ts("2025-01-02 09:00:00"), "vk", "cpc", "d", None),
            ("v3", None, "vk", "social", "e", None),
            # NULL visitor: one group, never matches a lead.
            (None, ts("2025-01-02 00:00:00"), "vk", "cpc", "f", None),
            # v4: only unpaid visits, 'CPC' is not paid.
            ("v4", ts("2025-01-02 00:00:00"), "vk", "CPC", "g", None),
        ],
        SESSIONS_SCHEMA,
    )
    leads = spark.createDataFrame(
        [
            ("v1", "100", ts("2025-01-02 00:00:00"), 10, None, 1),
            ("v1", "101", ts("2025-01-03 10:00:00"), 20, "Успешная продажа", 142),
            ("v1", "102", ts("2025-01-05 00:00:00"), 30, None, 2),
            ("v2", "200", ts("2025-01-06 00:00:00"), 5, None, 1),
            ("v2", "200", ts("2025-01-06 00:00:00"), 5, None, 1),
            ("v3", "300", ts("2025-01-06 00:00:00"), 7, None, 1),
            (None, "400", ts("2025-01-06 00:00:00"), 7, None, 1),
            ("v4", "500", ts("2025-01-06 00:00:00"), 7, None, 1),
        ],
        LEADS_SCHEMA,
    )
    return sessions, leads


def test_all_leads_semantics(tiny):
    sessions, leads = tiny
    rows = attribute_all_leads(sessions, leads).collect()
    got = sorted((r.visitor_id or "", r.utm_source, r.lead_id or "") for r in rows)
    assert got == [
        ("", "vk", ""),
        ("v1", "yandex", "101"),
        ("v1", "yandex", "102"),
        ("v2", "vk", "200"),
        ("v2", "vk", "200"),
        ("v3", "vk", ""),
    ]


def test_one_lead_semantics(tiny):
    sessions, leads = tiny
    rows = {r.visitor_id: r for r in attribute_one_lead(sessions, leads).collect()}
    assert set(rows) == {None, "v1", "v2", "v3"}
    assert rows["v1"].lead_id == "101"
    assert rows["v3"].visit_date is None and rows["v3"].utm_medium == "social"
    assert rows["v3"].lead_id is None


def test_one_lead_is_subset_of_all_leads(spark, sf001):
    one = A.last_paid_click_one_lead(spark, sf001)
    every = A.last_paid_click_rows(spark, sf001)
    assert one.groupBy("visitor_id").count().filter("count > 1").count() == 0
    assert one.exceptAll(every).count() == 0


def test_pick_runs_before_the_join(spark, sf001):
    plan = A.last_paid_click_one_lead(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "partial_min" in plan
