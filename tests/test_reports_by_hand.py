"""Every report over a few made-up rows, against results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from adcredit.plans import analysis, attribution, campaigns, economics, traffic
from adcredit.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA

from .conftest import assert_same_rows

SALE, DONE = "Успешная продажа", "Успешно реализовано"


def _june(day: int, hour: int = 0) -> datetime:
    return datetime(2023, 6, day, hour)


SESSIONS = [
    ("a", _june(1, 9), "vk", "cpc", "c1"),
    ("a", _june(2, 9), "yandex", "cpc", "c1"),
    ("a", _june(3, 9), "google", "organic", None),
    ("b", _june(1, 10), "yandex", "cpc", "c1"),
    ("b", _june(5, 10), "yandex", "cpc", "c1"),  # after b's only lead
    ("c", _june(2, 11), "yandex", "cpc", "c1"),
    ("d", _june(1, 12), "vk", "cpc", "c1"),  # at the instant of d's lead
    ("e", _june(1, 13), "vk", "cpc", "c1"),  # e's last visit by a paid medium
    ("e", _june(4, 13), "partner", "referral", "c2"),  # e's last visit that is not organic
    ("f", _june(1, 14), "vk", "social", None),
    ("g", _june(1, 15), "direct", None, None),
]
LEADS = [
    ("a", "L1", _june(4), 1000, SALE, 142),
    ("b", "L2", _june(3), 500, SALE, 142),
    ("c", "L3", _june(3), 0, "lost", 143),
    ("c", "L4", _june(6), 700, SALE, 142),
    ("d", "L5", _june(1, 12), 300, DONE, 142),
    ("e", "L6", _june(5), 200, SALE, 143),
    ("z", "L7", _june(2), None, None, 1),
]
VK_ADS = [
    (date(2023, 6, 1), "vk", "cpc", "c1", 40),
    (date(2023, 6, 1), "vk", "cpc", "c1", 20),
    (date(2023, 6, 1), "vk", "social", None, 10),
    (date(2023, 6, 2), "yandex", "cpc", "c1", 5),  # also on the other platform
    (date(2023, 6, 9), "vk", "cpc", "c1", 30),  # a day without visits
]
YA_ADS = [
    (date(2023, 6, 2), "yandex", "cpc", "c1", 100),
    (date(2023, 6, 5), "yandex", "cpc", "c1", 100),
]


def _write(spark, folder: str, sessions, leads, vk, ya) -> str:
    for name, rows, schema in [
        ("sessions", [(*r, None) for r in sessions], SESSIONS_SCHEMA),
        ("leads", leads, LEADS_SCHEMA),
        ("vk_ads", vk, ADS_SCHEMA),
        ("ya_ads", ya, ADS_SCHEMA),
    ]:
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, scratch) -> str:
    return _write(spark, str(scratch / "by_hand"), SESSIONS, LEADS, VK_ADS, YA_ADS)


@pytest.fixture(scope="module")
def no_rows(spark, scratch) -> str:
    return _write(spark, str(scratch / "no_rows"), [], [], [], [])


def test_attribution_in_report_order(spark, tables):
    rows = attribution.last_paid_click_top10(spark, tables).collect()
    assert [(r.visitor_id, r.lead_id) for r in rows] == [
        ("a", "L1"), ("c", "L4"), ("d", "L5"), ("e", "L6"), ("c", "L3"), ("f", None), ("b", None),
    ]


def test_daily_campaigns_in_report_order(spark, tables):
    measures = ["visitors_count", "total_cost", "leads_count", "purchases_count", "revenue"]
    rows = campaigns.daily_campaign_performance_top15(spark, tables)
    got = rows.select("utm_source", "utm_medium", "utm_campaign", "visit_date", *measures).collect()
    assert [tuple(r) for r in got] == [
        ("yandex", "cpc", "c1", "2023-06-02", 2, 105, 2, 1, 1000),
        ("vk", "cpc", "c1", "2023-06-01", 2, 60, 2, 2, 500),
        ("vk", "social", None, "2023-06-01", 1, 10, 0, 0, None),
        ("yandex", "cpc", "c1", "2023-06-05", 1, 100, 0, 0, None),
        ("vk", "cpc", "c1", "2023-06-09", None, 30, None, None, None),
    ]


@pytest.mark.parametrize(
    "report, expected",
    [
        (traffic.traffic_totals, [(11, 7)]),
        (traffic.visitors_by_source, [("vk", 4), ("yandex", 3), ("direct", 1), ("google", 1), ("partner", 1)]),
        (
            traffic.channel_overview,
            [("yandex", "cpc", 3, 4, 36.36, 4.0), ("vk", "cpc", 3, 3, 27.27, 3.0)]
            + [(s, m, 1, 1, 9.09, 1.0) for s, m in [("google", "organic"), ("partner", "referral"), ("vk", "social"), ("direct", None)]],
        ),
        (traffic.lead_authors, [(6,)]),
        (traffic.click_to_lead_conversion, [(7, 6, 85.71)]),
        (traffic.lead_to_purchase_conversion, [(7, 4, 57.14)]),
        # Both reports look a day's cost up by campaign, so equal costs on two days count once
        # and the other platform's 5 are not seen.
        (economics.source_roi, [("yandex", 3, 100, 2, 66.67, 50.0, 1, 1000, 900, 900.0, 33.33, 50.0, 100.0)]),
        (
            economics.campaign_profit,
            [
                ("yandex", "cpc", "c1", 3, 100, 2, 66.67, 50.0, 1, 1000, 900),
                ("vk", "cpc", "c1", 1, 60, 1, 100.0, 0.0, 0, 300, 240),
            ],
        ),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_report(spark, tables, report, expected):
    assert_same_rows(report(spark, tables).collect(), expected, report.__name__)


def test_spend_by_platform_holds_every_line(spark, tables):
    rows = campaigns.ad_spend_by_platform(spark, tables)
    assert (rows.count(), rows.groupBy().sum("daily_spent").first()[0]) == (6, 305)


def test_table_profile(spark, no_rows):
    # White space of several kinds, made up for the test.
    rows = [("x", 1), ("x", 1), ("", 1), ("y ", None), ("\u00a0y", 2), (None, 2)]
    got = analysis.profile_table(spark.createDataFrame(rows, "tag string, n long"), "t")
    assert_same_rows(got.collect(), [("t", "tag", 6, 1, 4, 1, 3), ("t", "n", 6, 1, 2, 1, 0)])
    empty = analysis.data_quality_summary(spark, no_rows).collect()
    assert len(empty) == 22 and all(tuple(r[2:]) == (0, 0, 0, 0, 0) for r in empty)
