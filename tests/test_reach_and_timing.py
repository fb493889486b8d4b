"""Reach over ranges of days, delayed effects of spend and time to lead. Planted data is made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from adcredit.plans import analysis, reach, timing
from tests.conftest import check_against_sql, duck_for


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reach_of_every_range_is_near(spark, data_root, which):
    tables = str(data_root / which)
    exact = {r[:3]: r[3:] for r in duck_for(tables).execute(reach.EXACT_REACH_SQL).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reach.visitor_reach_by_period(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for key, (visitors, visits) in exact.items():
        assert got[key][1] == visits
        assert abs(got[key][0] - visitors) <= max(2, 0.05 * visitors), key


def test_returning_visitors_count_once(spark):
    day = dt.datetime(2025, 1, 1, 12)
    rows = [(f"v{i}", day + dt.timedelta(d), "vk") for d in range(5) for i in range(30_000)]
    rows += [(None, day, None), (None, None, "vk"), (None, day, None)]
    sessions = spark.createDataFrame(rows, "visitor_id string, visit_date timestamp_ntz, source string")
    got = reach.reach_of_ranges(reach.daily_visitor_summaries(sessions)).collect()
    assert len(got) == 16
    for r in got:
        days = (r.last_day - r.first_day).days + 1
        assert r.total_visits == (30_000 * days if r.utm_source else 2)
        assert abs(r.approx_unique_visitors - (30_000 if r.utm_source else 0)) <= (1_500 if r.utm_source else 0)


SPEND = "spend_date date, utm_source string, utm_medium string, utm_campaign string, total_cost long"
LEADS = "day date, utm_source string, utm_medium string, utm_campaign string, leads double"


def _budgets(rng, campaigns, days):
    return {(c, d): rng.randrange(100, 9000) for c in range(campaigns) for d in range(days) if rng.random() < 0.7}


def _rows(values, first=dt.date(2025, 1, 1)):
    # Campaign 0 has no name, which makes it a campaign all the same.
    return [(first + dt.timedelta(d), "vk", "cpc", f"c{c}" if c else None, v) for (c, d), v in values.items()]


def test_planted_delay_is_found(spark):
    budgets = _budgets(random.Random(1), 10, 60)
    leads = {(c, d + 3): v / 50 for (c, d), v in budgets.items()}
    panel = timing.daily_panel(spark.createDataFrame(_rows(budgets), SPEND), spark.createDataFrame(_rows(leads), LEADS))
    assert timing.lag_effects(panel) == pytest.approx([0.02 if lag == 3 else 0 for lag in range(15)], abs=1e-9)


def test_effects_equal_a_regression_with_all_constants(spark):
    rng = random.Random(2)
    campaigns, days, lags = 5, 30, 4
    budgets = _budgets(rng, campaigns, days)
    leads = {(c, d): float(rng.randrange(9)) for c in range(campaigns) for d in range(days) if rng.random() < 0.5}
    matrix, found = [], []
    for c in range(campaigns):
        for d in range(days):
            constants = [float(c == i) for i in range(campaigns)] + [float(d == i) for i in range(1, days)]
            matrix.append([budgets.get((c, d - lag), 0) for lag in range(lags)] + constants)
            found.append(leads.get((c, d), 0))
    expected = np.linalg.lstsq(np.array(matrix, float), np.array(found), rcond=None)[0][:lags]
    panel = timing.daily_panel(spark.createDataFrame(_rows(budgets), SPEND), spark.createDataFrame(_rows(leads), LEADS))
    assert timing.lag_effects(panel, lags - 1) == pytest.approx(expected.tolist(), rel=1e-6, abs=1e-12)


def test_effects_that_the_data_cannot_settle_are_null(spark):
    leads = spark.createDataFrame([], LEADS)
    short = _budgets(random.Random(3), 4, 10)
    twins = {(c, d): 100 + d for c in range(3) for d in range(40)}
    for budgets in ({}, short, twins):
        panel = timing.daily_panel(spark.createDataFrame(_rows(budgets), SPEND), leads)
        assert timing.lag_effects(panel) == [None] * 15


def test_spend_lag_effect_has_every_lag(spark, data_root):
    rows = timing.spend_lag_effect(spark, str(data_root / "odd")).collect()
    assert [r.lag_days for r in rows] == list(range(15))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_time_to_lead_matches_sql(spark, data_root, which):
    tables = str(data_root / which)
    check_against_sql(timing.time_to_lead_curve(spark, tables), tables, timing.TIME_TO_LEAD_CURVE_SQL)


def test_latency_summary_finds_the_lower_median(spark):
    values = {"a": [5], "b": [0, 3600, 3600, 7300], None: [9000, 1, 7200, 7201, 7201, 40], "c": list(range(0, 90_000, 7))}
    rows = [(s, v) for s, found in values.items() for v in found]
    got = analysis.latency_summary(spark.createDataFrame(rows, "utm_source string, latency long")).collect()
    assert {r.utm_source: tuple(r)[1:] for r in got} == {
        s: (len(v), min(v), sorted(v)[(len(v) - 1) // 2], max(v)) for s, v in values.items()
    }


def test_latency_sums_only_grow_along_the_order(spark, sf001, capsys):
    """A sum up to the end is worked out anew for each row, so its time grows with the square of the rows."""
    analysis.lead_latency_by_source(spark, sf001).explain()
    assert "currentrow$(), unboundedfollowing$()" not in capsys.readouterr().out
