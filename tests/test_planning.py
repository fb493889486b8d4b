"""Visit forecasts (held-out accuracy) and spend response curves (exact fits, brute force)."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adcredit.operators.budget import revenue_curves, split_budget
from adcredit.operators.planning import forecast_daily_visits, last_busy_day, response_curves
from adcredit.operators.spend import UTM
from adcredit.plans import planning
from adcredit.plans.campaigns import daily_campaign_rows
from adcredit.sources import read_sessions

from .conftest import assert_same_rows, duck_for

DAILY_SCHEMA = "utm_source string, utm_medium string, day date, visits long"
POINT_SCHEMA = "utm_source string, utm_medium string, utm_campaign string, spend long, revenue long"


def _series(days: int, end: dt.date, base: float, slope: float, weekly: list[float], noise: float, rng):
    for k in range(days):
        day = end - dt.timedelta(days=days - 1 - k)
        yield day, max(0, round(base + slope * k + weekly[day.weekday()] + rng.gauss(0, noise)))


def test_forecast_is_accurate_on_held_out_weeks(spark):
    rng = random.Random(3)
    end = dt.date(2024, 3, 31)
    weekly = [30, 20, 10, 0, -10, -30, -20]
    # Made-up traffic: a rising channel with a weekly pattern, and a flat one.
    rows = [("yandex", "cpc", d, v) for d, v in _series(112, end, 200, 1.5, weekly, 4, rng)]
    rows += [("vk", "cpm", d, v) for d, v in _series(112, end, 50, 0.0, [0] * 7, 2, rng)]
    daily = spark.createDataFrame(rows, DAILY_SCHEMA)
    cut = end - dt.timedelta(days=28)
    forecast = forecast_daily_visits(daily.filter(F.col("day") <= F.lit(cut)), cut).collect()
    actual = {(s, m, d): v for s, m, d, v in rows if d > cut}
    assert len(forecast) == 2 * 28
    for channel in [("yandex", "cpc"), ("vk", "cpm")]:
        got = [r for r in forecast if (r.utm_source, r.utm_medium) == channel]
        truth = np.array([actual[(*channel, r.forecast_date)] for r in got])
        pred = np.array([r.visits_forecast for r in got])
        history = np.array([v for s, m, d, v in rows if (s, m) == channel and cut - dt.timedelta(days=83) <= d <= cut])
        mape = np.mean(np.abs(pred - truth) / truth)
        flat = np.mean(np.abs(history.mean() - truth) / truth)
        assert mape < 0.06, (channel, mape)
        if channel == ("yandex", "cpc"):
            # Trend and weekday pattern are what a flat mean misses; on pure noise the mean is optimal.
            assert mape < flat, (channel, mape, flat)
        inside = np.mean([(r.visits_low <= t <= r.visits_high) for r, t in zip(got, truth)])
        assert inside >= 0.7


def test_short_history_counts_days_without_visits(spark):
    end = dt.date(2024, 1, 10)
    rows = [("mail", "email", dt.date(2024, 1, 6), 10), ("mail", "email", end, 5)]
    got = forecast_daily_visits(spark.createDataFrame(rows, DAILY_SCHEMA), end, horizon=3).collect()
    # 15 visits over the 5 days from 6 to 10 January, three of them without visits.
    assert [r.history_days for r in got] == [5] * 3
    assert np.mean([r.visits_forecast for r in got]) == pytest.approx(3.0, abs=1.5)
    assert [r.forecast_date for r in got] == [dt.date(2024, 1, 11), dt.date(2024, 1, 12), dt.date(2024, 1, 13)]


def test_silent_channels_are_forecast_and_a_future_row_changes_nothing(spark):
    end = dt.date(2024, 6, 30)
    # Made-up traffic: one busy channel, one silent for 100 days, and one row dated years ahead.
    rows = [("vk", "cpc", end - dt.timedelta(days=k), 500) for k in range(150)]
    rows += [("mail", "email", end - dt.timedelta(days=k), 40) for k in range(100, 150)]
    future = [("vk", "cpc", dt.date(2031, 1, 1), 1)]
    daily = spark.createDataFrame(rows + future, DAILY_SCHEMA)
    assert last_busy_day(daily) == end
    got = forecast_daily_visits(daily, end).groupBy("utm_source").agg(F.avg("visits_forecast")).collect()
    by_source = dict(map(tuple, got))
    assert by_source["vk"] == pytest.approx(500, rel=0.02)
    assert 0 <= by_source["mail"] < 10


def test_response_curve_recovers_an_exact_curve(spark):
    spends = [1000, 2000, 3000, 4000, 8000]
    median = 3000
    rows = [("vk", "cpc", "c1", s, round(50000 * math.log1p(s / median))) for s in spends]
    (r,) = response_curves(spark.createDataFrame(rows, POINT_SCHEMA), UTM).collect()
    assert r.half_saturation_spend == median
    assert math.isclose(r.curve_scale, 50000, rel_tol=1e-4)
    assert r.r2 > 0.9999
    assert math.isclose(r.marginal_roi_at_avg_spend, r.curve_scale / (median + 3600))
    assert r.advice == "increase"


def test_response_curves_match_numpy_fit(spark, sf001):
    got = planning.spend_response_curves(spark, sf001).collect()
    rows = daily_campaign_rows(spark, sf001).filter(F.col("total_cost") > 0).collect()
    groups: dict = {}
    for row in rows:
        groups.setdefault((row.utm_source, row.utm_medium, row.utm_campaign), []).append(
            (row.total_cost, row.revenue or 0)
        )
    assert len(got) == len(groups)
    for r in got:
        pts = np.array(groups[(r.utm_source, r.utm_medium, r.utm_campaign)], dtype=float)
        s = float(np.median(pts[:, 0]))
        x = np.log1p(pts[:, 0] / s)
        (a,), *_ = np.linalg.lstsq(x[:, None], pts[:, 1], rcond=None)
        assert r.spend_days == len(pts)
        assert math.isclose(r.half_saturation_spend, s)
        assert r.curve_scale == pytest.approx(a, rel=1e-9, abs=1e-9)


def test_forecast_job_covers_every_channel(spark, sf001):
    got = planning.daily_visits_forecast(spark, sf001)
    channels = read_sessions(spark, sf001).filter(F.col("visit_date").isNotNull()).select("source", "medium").distinct()
    assert got.select("utm_source", "utm_medium").distinct().count() == channels.count()
    assert got.count() == 28 * channels.count()
    assert got.filter(F.col("visits_forecast") < 0).count() == 0


def _check_plan(rows) -> None:
    """The laws of a best split: nothing is gained by moving money between campaigns."""
    assert all(r.suggested_daily_spend >= 0 and math.isfinite(r.suggested_revenue) for r in rows)
    budget = sum(r.current_daily_spend for r in rows)
    assert sum(r.suggested_daily_spend for r in rows) == pytest.approx(budget)
    assert sum(r.suggested_revenue for r in rows) >= sum(r.current_revenue for r in rows) * (1 - 1e-9)
    assert sum(r.fitted_revenue for r in rows) == pytest.approx(sum(r.observed_revenue for r in rows))
    funded = [r.marginal_revenue for r in rows if r.suggested_daily_spend > 0]
    assert min(funded) == pytest.approx(max(funded))
    assert max(r.marginal_revenue for r in rows) <= max(funded) * (1 + 1e-9)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_budget_plan_is_the_best_split_of_the_same_money(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    rows = planning.budget_reallocation_plan(spark, tables_dir).collect()
    ads = duck_for(tables_dir)
    lines = "(SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)"
    spent = ads.execute(
        "SELECT utm_source, utm_medium, utm_campaign,"
        f" greatest(0, sum(daily_spent) / (SELECT count(DISTINCT campaign_date) FROM {lines})) FROM {lines} GROUP BY ALL"
    ).fetchall()
    assert_same_rows([r[:4] for r in rows], spent)
    _check_plan(rows)


def test_money_moves_to_the_campaign_that_responds(spark):
    # Made-up campaigns over 40 days: one earns with spend, one earns the same without, one only has refunds.
    days = range(40)
    rows = [("vk", "cpc", "works", 100 + 50 * (d % 5), round(900 * math.log1p((100 + 50 * (d % 5)) / 200))) for d in days]
    rows += [("vk", "cpc", "idle", 100 + 50 * (d % 5), 500) for d in days]
    rows += [("vk", "cpc", "refunds", 0 if d else -10, -5) for d in days]
    curves = revenue_curves(spark.createDataFrame(rows, POINT_SCHEMA), UTM, len(days))
    got = {r.utm_campaign: r for r in split_budget(curves).collect()}
    assert got["works"].slope * got["works"].size == pytest.approx(900, rel=0.2)
    assert got["works"].suggested > 1.5 * got["works"].current and got["idle"].suggested < 0.5 * got["idle"].current
    assert (got["refunds"].current, got["refunds"].suggested, got["refunds"].slope) == (0, 0, 0)
    assert sum(r.suggested for r in got.values()) == pytest.approx(400)
    assert split_budget(revenue_curves(spark.createDataFrame([], POINT_SCHEMA), UTM, 1)).count() == 0
