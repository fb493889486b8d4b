"""Incremental refresh of the daily campaign table against a full rebuild."""

from __future__ import annotations

import shutil
from datetime import date, datetime

import pytest

from adcredit.operators.attribution import attribute_one_lead
from adcredit.operators.funnel import FUNNEL_MEASURES, funnel_with_spend
from adcredit.functions.dates import calendar_date, day_key
from adcredit.operators.spend import UTM
from adcredit.plans.refresh import refresh_increment, stored_daily
from adcredit.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA

from .conftest import assert_same_rows

# Made-up visits, leads and spend lines, cut into three increments.
SESSIONS = [
    [
        ("v1", datetime(2023, 6, 1, 10), "yandex", "cpc", "spring", None),
        ("v2", datetime(2023, 6, 1, 11), "vk", "cpm", "brand", None),
        ("v3", datetime(2023, 6, 2, 9), "google", "organic", None, None),
        (None, datetime(2023, 6, 2, 9), "yandex", "cpc", "spring", None),
    ],
    [
        # v1 clicks again: its credit moves to 6 June and another campaign.
        ("v1", datetime(2023, 6, 6, 8), "vk", "cpc", "summer", None),
        ("v4", datetime(2023, 6, 6, 8), "yandex", "cpc", "spring", None),
        ("v4", datetime(2023, 6, 6, 8), "yandex", "cpc", "spring", None),
    ],
    [
        ("v5", datetime(2023, 6, 7, 12), "vk", "cpp", "brand", None),
    ],
]

LEADS = [
    [
        ("v1", "L1", datetime(2023, 6, 1, 12), 100, "Успешная продажа", 142),
    ],
    [
        # A lead for v2 adds to an old day.
        ("v2", "L2", datetime(2023, 6, 3, 12), None, "", 13),
        ("v1", "L3", datetime(2023, 6, 6, 9), 300, "", 142),
        (None, "L4", datetime(2023, 6, 6, 9), 50, "", 142),
    ],
    [
        ("v2", "L5", datetime(2023, 6, 2, 12), 700, "Успешная продажа", 142),
        ("v5", "L6", datetime(2023, 6, 7, 11), 10, "", 142),
    ],
]

ADS = [
    [(date(2023, 6, 1), "yandex", "cpc", "spring", 1000)],
    [(date(2023, 6, 1), "yandex", "cpc", "spring", 500), (date(2023, 6, 9), "vk", "cpc", "autumn", 70)],
    [],
]


def _ads(spark, rows):
    return {"yandex": spark.createDataFrame(rows, ADS_SCHEMA), "vk": spark.createDataFrame([], ADS_SCHEMA)}


def _increment(spark, k):
    sessions = spark.createDataFrame(SESSIONS[k], SESSIONS_SCHEMA)
    leads = spark.createDataFrame(LEADS[k], LEADS_SCHEMA)
    return sessions, leads, _ads(spark, ADS[k])


def _rebuilt(spark, upto):
    sessions = spark.createDataFrame([r for k in range(upto) for r in SESSIONS[k]], SESSIONS_SCHEMA)
    leads = spark.createDataFrame([r for k in range(upto) for r in LEADS[k]], LEADS_SCHEMA)
    ads = _ads(spark, [r for k in range(upto) for r in ADS[k]])
    merged = funnel_with_spend(attribute_one_lead(sessions, leads), ads, calendar_date, "day")
    return merged.select(*UTM, day_key("day").alias("visit_date"), *FUNNEL_MEASURES)


@pytest.fixture()
def store(scratch, request):
    # Spark would read the brackets of a parameter as a pattern.
    return str(scratch / "refresh" / request.node.name.translate({ord("["): "-", ord("]"): None}))


@pytest.mark.parametrize("compact_every", [1, 2, 8])
def test_each_increment_matches_rebuild(spark, store, compact_every):
    for k in range(len(SESSIONS)):
        assert refresh_increment(spark, store, k + 1, *_increment(spark, k), buckets=4, compact_every=compact_every)
        assert_same_rows(stored_daily(spark, store).collect(), _rebuilt(spark, k + 1).collect(), f"after {k + 1}")


def test_moved_credit_removes_stale_row(spark, store):
    refresh_increment(spark, store, 1, *_increment(spark, 0), buckets=4)
    refresh_increment(spark, store, 2, *_increment(spark, 1), buckets=4)
    rows = {(r.utm_source, r.utm_campaign, r.visit_date): r for r in stored_daily(spark, store).collect()}
    # v1 left (yandex, spring, 1 June) for (vk, summer, 6 June); only spend keeps the old key.
    moved = rows[("vk", "summer", "2023-06-06")]
    assert (moved.visitors_count, moved.leads_count, moved.revenue) == (1, 1, 300)
    old = rows[("yandex", "spring", "2023-06-01")]
    assert (old.visitors_count, old.total_cost, old.leads_count) == (None, 1500, None)


def test_only_changed_days_are_written(spark, store):
    for k in range(len(SESSIONS)):
        refresh_increment(spark, store, k + 1, *_increment(spark, k), buckets=4)
    # The third increment brings v5's visit; v2's new lead comes before its first, so v2's day changes too.
    days = {r.day for r in spark.read.parquet(f"{store}/daily/inc=3").select("day").collect()}
    assert days == {date(2023, 6, 1), date(2023, 6, 7)}


def _counted(df, reads):
    """The same rows; ``reads`` grows by one whenever one of them is read."""

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def test_each_row_of_an_increment_is_read_once(spark, store):
    for k in range(2):
        sessions, leads, ads = _increment(spark, k)
        reads = {name: spark.sparkContext.accumulator(0) for name in ("sessions", "leads", "ads")}
        ads = ads | {"yandex": _counted(ads["yandex"], reads["ads"])}
        increment = _counted(sessions, reads["sessions"]), _counted(leads, reads["leads"]), ads
        refresh_increment(spark, store, k + 1, *increment, buckets=4)
        assert {name: n.value for name, n in reads.items()} == {
            "sessions": len(SESSIONS[k]), "leads": len(LEADS[k]), "ads": len(ADS[k])
        }
    assert_same_rows(stored_daily(spark, store).collect(), _rebuilt(spark, 2).collect(), "read once")


def test_committed_increment_is_skipped(spark, store):
    assert refresh_increment(spark, store, 1, *_increment(spark, 0), buckets=4)
    assert not refresh_increment(spark, store, 1, *_increment(spark, 0), buckets=4)
    with pytest.raises(ValueError):
        refresh_increment(spark, store, 3, *_increment(spark, 2), buckets=4)


@pytest.mark.parametrize("compact_every", [2, 8])
def test_increment_redone_after_stop(spark, store, compact_every):
    refresh_increment(spark, store, 1, *_increment(spark, 0), buckets=4, compact_every=compact_every)
    refresh_increment(spark, store, 2, *_increment(spark, 1), buckets=4, compact_every=compact_every)
    # Drop the commit mark: increment 2 now looks as if it stopped before committing.
    shutil.rmtree(f"{store}/commits/inc=2")
    assert refresh_increment(spark, store, 2, *_increment(spark, 1), buckets=4, compact_every=compact_every)
    assert_same_rows(stored_daily(spark, store).collect(), _rebuilt(spark, 2).collect(), "redone")
