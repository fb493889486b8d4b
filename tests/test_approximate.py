"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from adcredit.plans import analysis
from tests.conftest import duck_for


def _within(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_daily_unique_visitors_error(spark, sf001):
    got = {
        (r.visit_date, r.utm_source, r.utm_medium): (r.approx_unique_visitors, r.total_visits)
        for r in analysis.approx_daily_unique_visitors(spark, sf001).collect()
    }
    exact = duck_for(sf001).execute(
        "SELECT CAST(visit_date AS DATE), source, medium, count(DISTINCT visitor_id), count(*) "
        "FROM sessions GROUP BY 1, 2, 3"
    ).fetchall()
    assert len(got) == len(exact)
    for d, s, m, n, visits in exact:
        est, tv = got[(d, s, m)]
        assert tv == visits
        assert _within(est, n) and (n != 0 or est == 0)


def test_campaign_unique_visitors_error(spark, odd_dir):
    rows = analysis.approx_campaign_unique_visitors(spark, odd_dir).collect()
    got = {(r.utm_source, r.utm_medium, r.utm_campaign): r for r in rows}
    con = duck_for(odd_dir)
    exact = con.execute(
        "SELECT source, medium, campaign, count(DISTINCT visitor_id) FROM sessions GROUP BY 1, 2, 3"
    ).fetchall()
    cost = dict(
        ((a, b, c), v)
        for a, b, c, v in con.execute(
            "SELECT utm_source, utm_medium, utm_campaign, sum(daily_spent) FROM "
            "(SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY 1, 2, 3"
        ).fetchall()
    )
    assert len(got) == len(exact)
    for s, m, c, n in exact:
        r = got[(s, m, c)]
        assert _within(r.approx_unique_visitors, n)
        assert r.total_cost == cost.get((s, m, c))


def test_latency_quantiles_rank_error(spark, sf001):
    rows = analysis.approx_lead_latency_quantiles(spark, sf001).collect()
    values = {}
    for source, latency in analysis._latencies(spark, sf001).collect():
        values.setdefault(source, []).append(latency)
    assert {r.utm_source for r in rows} == set(values)
    for r in rows:
        data = sorted(values[r.utm_source])
        n = len(data)
        assert r.leads == n
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(data) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
