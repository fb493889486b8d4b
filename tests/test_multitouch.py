"""Path and journey operators, the Markov solve, and multi-touch credit against brute force."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adcredit.operators.sequences import collapsed_paths, journeys
from adcredit.plans import multitouch as M
from adcredit.plans.economics import spend_reconciliation
from adcredit.plans.sqltext import PAID_LIST
from tests.conftest import duck_for

T0 = dt.datetime(2025, 1, 1, 9, 50)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_journeys_split_only_on_gaps_over_limit(spark):
    rows = [
        ("a", at(0)),
        ("a", at(30)),  # exactly 30 minutes: same journey, and crosses an hour boundary
        ("a", at(60) + dt.timedelta(microseconds=1)),  # 30 min + 1 us: new journey
        ("a", at(60) + dt.timedelta(microseconds=1)),  # repeat row: same journey
        ("a", at(300)),  # long gap, several hours later
        ("b", at(5)),
    ]
    df = spark.createDataFrame(rows, "visitor_id string, visit_date timestamp_ntz")
    got = sorted(tuple(r) for r in journeys(df, {"visits": (F.sum, F.lit(1))}, 30).collect())
    after = at(60) + dt.timedelta(microseconds=1)
    assert got == [
        ("a", 1, at(0), at(30), 2),
        ("a", 2, after, after, 2),
        ("a", 3, at(300), at(300), 1),
        ("b", 1, at(5), at(5), 1),
    ]


def test_crawler_visits_are_spread_by_hour_before_any_window(spark, odd_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (M.conversion_paths, M.markov_channel_attribution):
            plan = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
            lines = plan.splitlines()
            innermost = max(i for i, line in enumerate(lines) if "Window" in line)
            below = next(line for line in lines[innermost:] if "Exchange" in line)
            assert "visitor_id" in below and "bucket" in below
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_paths_collapse_across_hour_buckets(spark):
    rows = [
        ("a", at(0), "vk"),
        ("a", at(5), "vk"),
        ("a", at(15), "yandex"),  # next hour starts at 10:00
        ("a", at(20), "yandex"),
        ("a", at(200), "yandex"),  # hours later, still the same run
        ("a", at(201), "vk"),
        ("b", at(1), "tg"),
    ]
    df = spark.createDataFrame(rows, "visitor_id string, visit_date timestamp_ntz, label string")
    got = {r.visitor_id: r.path for r in collapsed_paths(df, "label", ["visit_date", "label"]).collect()}
    assert got == {"a": ["vk", "yandex", "vk"], "b": ["tg"]}


def _power_iteration_effects(paths):
    """Independent removal-effect computation by value iteration."""
    counts = defaultdict(lambda: defaultdict(float))
    for states, converted, visitors in paths:
        seq = ["start", *states, "conversion" if converted else "(lost)"]
        for a, b in zip(seq, seq[1:]):
            counts[a][b] += visitors
    prob = {a: {b: n / sum(row.values()) for b, n in row.items()} for a, row in counts.items()}

    def reach(removed):
        x = defaultdict(float)
        for _ in range(5000):
            nx = defaultdict(float)
            for a, row in prob.items():
                if a == removed:
                    continue
                nx[a] = sum(
                    p * (1.0 if b == "conversion" else 0.0 if b in ("(lost)", removed) else x[b])
                    for b, p in row.items()
                )
            x = nx
        return x["start"]

    base = reach(None)
    sources = {s for states, _, _ in paths for s in states}
    return {s: 1 - reach(s) / base for s in sources}


def test_markov_matches_value_iteration(spark, sf001):
    paths = [
        (list(r.path), r.converted, r.visitors) for r in M.distinct_paths(spark, sf001).collect()
    ]
    expected = _power_iteration_effects(paths)
    conversions = sum(v for _, c, v in paths if c)
    total = sum(expected.values())
    got = {r.utm_source: r for r in M.markov_channel_attribution(spark, sf001).collect()}
    assert set(got) == set(expected)
    for s, e in expected.items():
        assert got[s].removal_effect == pytest.approx(e, abs=1e-6)
        assert got[s].credited_conversions == pytest.approx(conversions * e / total, abs=1e-4)


def test_paths_match_sql_paths(spark, odd_dir):
    con = duck_for(odd_dir)
    expected = dict(
        (p, (v, c)) for p, v, c in con.execute(M.CONVERSION_PATHS_SQL).fetchall()
    )
    got = {r.path: (r.visitors, r.converted) for r in M.conversion_paths(spark, odd_dir).collect()}
    assert got == expected


# Each lead's touches by a direct lead-by-visit comparison, with the share each touch gets.
_TOUCH_SHARES_SQL = """
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY file_row_number DESC) AS rn
        FROM leads_ordered WHERE visitor_id IS NOT NULL
    ) WHERE rn = 1
),
touches AS (
    SELECT c.lead_id, s.source, s.medium, s.campaign,
           coalesce(c.amount, 0) AS amount_value,
           CASE WHEN c.closing_reason = 'Успешная продажа' OR c.status_id = 142 THEN 1.0 ELSE 0.0 END
               AS purchase_value,
           {weight} AS w
    FROM cur c
    JOIN sessions s
      ON s.visitor_id = c.visitor_id
     AND s.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
     AND s.visit_date >= c.created_at - INTERVAL 30 DAY
     AND s.visit_date <= c.created_at
)
SELECT source, medium, campaign,
       sum(w / total) AS credited_leads,
       sum(amount_value * w / total) AS credited_revenue,
       sum(purchase_value * w / total) AS credited_purchases
FROM (SELECT *, sum(w) OVER (PARTITION BY lead_id) AS total FROM touches)
GROUP BY source, medium, campaign
"""

_HALF_LIFE_WEIGHT = (
    "pow(2.0, -(epoch_us(c.created_at) - epoch_us(s.visit_date)) / (7 * 86400 * 1e6))"
)


@pytest.mark.parametrize(
    ("job", "weight"),
    [("linear_touch_attribution", "1.0"), ("time_decay_attribution", _HALF_LIFE_WEIGHT)],
)
def test_touch_credit_matches_brute_force(spark, odd_dir, job, weight):
    con = duck_for(odd_dir)
    expected = {
        (s, m, c): (leads, revenue, purchases)
        for s, m, c, leads, revenue, purchases in con.execute(_TOUCH_SHARES_SQL.format(weight=weight)).fetchall()
    }
    got = {
        (r.utm_source, r.utm_medium, r.utm_campaign): (r.credited_leads, r.credited_revenue, r.credited_purchases)
        for r in getattr(M, job)(spark, odd_dir).collect()
    }
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-9), key


def test_touch_credit_sums_to_leads_with_touches(spark, odd_dir):
    """Every lead with at least one touch hands out exactly one lead of credit."""
    con = duck_for(odd_dir)
    per_lead = _TOUCH_SHARES_SQL.format(weight="1.0").split("SELECT source, medium, campaign,")[0]
    leads_with_touches = con.execute(per_lead + "SELECT count(DISTINCT lead_id) FROM touches").fetchone()[0]
    assert leads_with_touches > 0
    for job in ("linear_touch_attribution", "time_decay_attribution"):
        total = sum(r.credited_leads for r in getattr(M, job)(spark, odd_dir).collect())
        assert total == pytest.approx(leads_with_touches, rel=1e-9)


def test_windowed_counts_equal_pairs_at_window_edges(spark):
    from adcredit.operators.multitouch import lead_touches, windowed_touch_counts
    from adcredit.sources.schemas import SESSIONS_SCHEMA

    created = dt.datetime(2024, 3, 31, 12, 0)
    start = created - dt.timedelta(days=30)
    # Made-up visits around both ends of one visitor's 30-day window.
    visits = [
        ("v1", start, "ya", "cpc", "a", None),
        ("v1", start - dt.timedelta(microseconds=1), "ya", "cpc", "a", None),
        ("v1", created, "ya", "cpc", "a", None),
        ("v1", created, "ya", "cpc", "a", None),
        ("v1", created + dt.timedelta(microseconds=1), "ya", "cpc", "a", None),
        ("v1", dt.datetime(2024, 3, 15, 23, 59, 59), "vk", "cpm", None, None),
        ("v1", dt.datetime(2024, 3, 16, 0, 0, 0), "vk", "cpm", None, None),
        ("v1", dt.datetime(2024, 3, 16, 0, 0, 0), "vk", "organic", None, None),
        ("v2", dt.datetime(2024, 3, 20), "ya", "cpc", "a", None),
        (None, dt.datetime(2024, 3, 20), "ya", "cpc", "a", None),
    ]
    leads = spark.createDataFrame(
        [("v1", "L1", created), ("v1", "L2", created), ("v2", "L3", start), ("v3", "L4", created)],
        "visitor_id string, lead_id string, created_at timestamp_ntz",
    )
    sessions = spark.createDataFrame(visits, SESSIONS_SCHEMA)
    weights: dict = defaultdict(lambda: [0, 0.0])
    for r in lead_touches(sessions, leads).collect():
        w = weights[(r.lead_id, r.utm_source, r.utm_medium, r.utm_campaign)]
        w[0] += 1
        w[1] += 2.0 ** (-(r.created_at - r.visit_date).total_seconds() / (7 * 86400))
    got = {
        (r.lead_id, r.utm_source, r.utm_medium, r.utm_campaign): (r.touches, r.decayed)
        for r in windowed_touch_counts(sessions, leads).collect()
    }
    assert set(got) == set(weights)
    for key, (n, w) in weights.items():
        assert got[key][0] == n, key
        assert got[key][1] == pytest.approx(w, rel=1e-12), key
    assert got[("L1", "ya", "cpc", "a")][0] == 3


@pytest.mark.parametrize("weight", ["touches", "decayed"])
def test_leads_do_not_meet_the_campaigns_of_their_visitor(spark, weight):
    """A made-up crawler with a lead and a new campaign every hour: rows stay as many as leads and visits."""
    from adcredit.operators.multitouch import credit_touches, lead_values, windowed_touch_counts
    from adcredit.sources.schemas import SESSIONS_SCHEMA

    n, window = 1500, 720
    times = [T0 + dt.timedelta(hours=i) for i in range(n)]
    sessions = spark.createDataFrame([("v", t, "vk", "cpc", f"c{i}", None) for i, t in enumerate(times)], SESSIONS_SCHEMA)
    leads = spark.createDataFrame(
        [("v", f"L{i}", t, 10 if i < 100 else 0, None, 142 if i < 100 else 1) for i, t in enumerate(times)],
        "visitor_id string, lead_id string, created_at timestamp_ntz, amount long, closing_reason string, status_id int",
    )
    counts = windowed_touch_counts(sessions, lead_values(leads), by=())
    assert counts.count() == n

    def share_of(age: int) -> float:
        return 1.0 if weight == "touches" else 2.0 ** (-age / (7 * 24))

    totals = [sum(share_of(age) for age in range(min(i, window) + 1)) for i in range(n)]
    share = [[share_of(i - c) / totals[i] for i in range(c, min(n, c + window + 1))] for c in range(n)]
    got = {int(r.utm_campaign[1:]): r for r in credit_touches(sessions, counts, weight).collect()}
    assert len(got) == n
    for c, r in got.items():
        sold = sum(share[c][: max(0, 100 - c)])
        assert (r.credited_leads, r.credited_revenue, r.credited_purchases) == pytest.approx((sum(share[c]), 10 * sold, sold), rel=1e-9)
        assert c < 100 or r.credited_revenue == 0


@pytest.mark.parametrize("job", [M.conversion_paths, spend_reconciliation])
def test_visits_are_scanned_once(spark, sf001, job, capsys):
    job(spark, sf001).explain()
    assert len(re.findall(r"FileScan parquet \[[^]]*visit_date#", capsys.readouterr().out)) == 1


def test_first_cut_keeps_all_visits_of_the_visitors_and_few_others(spark):
    from adcredit.operators.prefilter import probably_among

    # Made-up ids; every hundredth visitor has a lead.
    visits = spark.range(20_000).selectExpr("concat('v', id % 10000) AS visitor_id", "id AS n").unionByName(
        spark.sql("SELECT CAST(NULL AS STRING) AS visitor_id, -1L AS n")
    )
    authors = spark.range(0, 10_000, 100).selectExpr("concat('v', id) AS visitor_id").unionByName(
        spark.sql("SELECT CAST(NULL AS STRING) AS visitor_id")
    )
    kept = [r.n for r in probably_among(visits, authors).collect()]
    assert len(kept) == len(set(kept)) < 300
    assert set(range(0, 20_000, 100)) <= set(kept)


def test_only_visits_of_lead_authors_are_joined_for_credit(spark, sf001, monkeypatch):
    """The join on visitor ids gets few of the visits of people who never left a lead."""
    joined = []
    cut = M.probably_among
    monkeypatch.setattr(M, "probably_among", lambda *a: joined.append(cut(*a)) or joined[-1])
    M.time_decay_attribution(spark, sf001)
    authors, strangers = duck_for(sf001).execute(
        f"""SELECT count(*) FILTER (known), count(*) FILTER (NOT known) FROM (
              SELECT visitor_id IN (SELECT visitor_id FROM leads WHERE visitor_id IS NOT NULL) AS known
              FROM sessions WHERE medium IN {PAID_LIST} AND visitor_id IS NOT NULL AND visit_date IS NOT NULL)"""
    ).fetchone()
    assert authors <= joined[0].count() < authors + strangers / 10
