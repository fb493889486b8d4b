"""Propensity models: laws on real tables, brute-force features, held-out accuracy."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from adcredit.functions.rules import is_paid, sale_or_won
from adcredit.operators.propensity import fit_propensity, lead_history_features, score, visitor_features
from adcredit.plans import models
from adcredit.plans.leads import current_leads, source_scope
from adcredit.sources import read_leads, read_sessions
from adcredit.sources.schemas import SESSIONS_SCHEMA
from adcredit.sources.sinks import output_path


@pytest.fixture(scope="module")
def lead_scores(spark, odd_dir):
    return models.lead_purchase_propensity(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def visitor_scores(spark, odd_dir):
    return models.visitor_lead_propensity(spark, odd_dir).collect()


def test_lead_scores_are_calibrated_and_complete(spark, odd_dir, lead_scores):
    leads = current_leads(spark, odd_dir)
    rate = leads.agg(F.avg(sale_or_won().cast("double"))).first()[0]
    ids = [r.lead_id for r in lead_scores]
    assert len(ids) == len(set(ids)) == leads.count()
    assert all(0.0 <= r.purchase_probability <= 1.0 for r in lead_scores)
    mean = sum(r.purchase_probability for r in lead_scores) / len(lead_scores)
    assert abs(mean - rate) <= 0.02


def test_visitor_scores_are_calibrated_and_complete(spark, odd_dir, visitor_scores):
    visitors = read_sessions(spark, odd_dir).filter(F.col("visitor_id").isNotNull()).select("visitor_id").distinct()
    authors = read_leads(spark, odd_dir).select("visitor_id").distinct()
    rate = visitors.join(authors, "visitor_id", "left_semi").count() / visitors.count()
    ids = [r.visitor_id for r in visitor_scores]
    assert len(ids) == len(set(ids)) == visitors.count()
    assert all(0.0 <= r.lead_probability <= 1.0 for r in visitor_scores)
    mean = sum(r.lead_probability for r in visitor_scores) / len(visitor_scores)
    assert abs(mean - rate) <= 0.02


def test_same_input_gives_same_scores(spark, odd_dir, lead_scores, visitor_scores):
    again = models.lead_purchase_propensity(spark, odd_dir).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, lead_scores))
    again = models.visitor_lead_propensity(spark, odd_dir).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, visitor_scores))


def test_models_and_scores_are_stored(spark, odd_dir, lead_scores):
    model = PipelineModel.load(output_path(spark, "lead_purchase_propensity/model"))
    assert len(model.stages) == 3
    stored = spark.read.parquet(output_path(spark, "lead_purchase_propensity/scores"))
    assert stored.count() == len(lead_scores)


def test_lead_history_matches_brute_force(spark, odd_dir):
    """Bucketed running counts equal a direct lead-by-visit comparison."""
    sessions = read_sessions(spark, odd_dir)
    leads = current_leads(spark, odd_dir)
    features, _, _ = lead_history_features(sessions, leads)
    got = {r.lead_id: (r.log_visits, r.log_paid_visits, r.last_source) for r in features.collect()}

    visits = sessions.filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    pairs = leads.alias("l").join(
        visits.alias("v"),
        (F.col("l.visitor_id") == F.col("v.visitor_id")) & (F.col("v.visit_date") <= F.col("l.created_at")),
        "left",
    )
    brute = pairs.groupBy("l.lead_id").agg(
        F.count("v.visit_date").alias("n"),
        F.sum(F.when(is_paid(F.col("v.medium")), 1).otherwise(0)).alias("p"),
        F.max(F.struct("v.visit_date", F.coalesce("v.source", F.lit("(none)")).alias("s"))).alias("last"),
    )
    for r in brute.collect():
        n, p, src = got[r.lead_id]
        assert math.isclose(n, math.log1p(r.n)), r.lead_id
        assert math.isclose(p, math.log1p(r.p or 0)), r.lead_id
        expected_source = r["last"]["s"] if r.n else "(none)"
        assert src == f"ls={expected_source}", r.lead_id
    assert len(got) == leads.count()


def test_held_out_visitors_are_ranked_well(spark):
    """On visits where leads follow a known rule, held-out AUC is high."""
    rng = random.Random(7)
    start = datetime(2023, 6, 1)
    rows, labels = [], []
    # Made-up visitors: those with several paid visits mostly leave a lead.
    for i in range(3000):
        vid = f"visitor-{i}"
        n = rng.randint(1, 8)
        paid = rng.random() < 0.5
        for _ in range(n):
            medium = rng.choice(["cpc", "cpm"]) if paid else rng.choice(["organic", "referral"])
            rows.append((vid, start + timedelta(hours=rng.randint(0, 600)), "yandex", medium, "c1", None))
        chance = 0.8 if paid and n >= 4 else 0.05
        labels.append((vid, float(rng.random() < chance)))
    sessions = spark.createDataFrame(rows, SESSIONS_SCHEMA)
    label_df = spark.createDataFrame(labels, "visitor_id string, label double")
    features, numeric, categorical = visitor_features(sessions)
    data = features.join(label_df, "visitor_id")
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    model_path = f"{spark.conf.get('spark.sql.warehouse.dir')}/held-out-model"
    model = fit_propensity(train, numeric, categorical, "label", model_path)
    scored = score(model, test, "visitor_id", "p").join(test.select("visitor_id", "label"), "visitor_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(scored)
    assert auc > 0.85


def test_backtest_learns_from_earlier_weeks_only(spark, sf001):
    weeks = {r.week_start: r for r in models.lead_scoring_backtest(spark, sf001).collect()}
    folder = output_path(spark, f"lead_scoring_backtest/src={source_scope(sf001)}")
    rows = spark.read.parquet(f"{folder}/features").select("lead_id", "week", "label").toPandas()
    assert rows.groupby("week").size().to_dict() == {w: r.leads for w, r in weeks.items()}
    first = weeks.pop(min(weeks))
    assert (first.mean_probability, first.auc, first.brier_score) == (None, None, None)
    for week, r in weeks.items():
        scores = spark.read.parquet(f"{folder}/scores/{week}").toPandas().merge(rows, on="lead_id")
        assert len(scores) == r.leads
        won, lost = (scores.probability[scores.label == v].to_numpy() for v in (1, 0))
        if len(won) and len(lost):
            above = (won[:, None] > lost).mean() + (won[:, None] == lost).mean() / 2
            assert r.auc == pytest.approx(above)
        else:
            assert r.auc is None
        assert r.brier_score == pytest.approx(((scores.probability - scores.label) ** 2).mean())
        assert r.brier_score >= (r.mean_probability - r.purchase_rate) ** 2 - 1e-12


def test_only_visits_of_lead_authors_are_put_in_order(spark, monkeypatch):
    """Lead histories sort few of the visits of people who never left a lead."""
    from adcredit.operators import propensity

    kept = []
    cut = propensity.probably_among
    monkeypatch.setattr(propensity, "probably_among", lambda *a: kept.append(cut(*a)) or kept[-1])
    # Made-up visits: ten visitors in a thousand leave a lead.
    visits = spark.range(5000).selectExpr(
        "concat('v', id % 1000) AS visitor_id", "TIMESTAMP_NTZ'2024-03-01 10:00:00' AS visit_date", "'vk' AS source", "'cpc' AS medium"
    )
    leads = spark.range(10).selectExpr(
        "concat('v', id) AS visitor_id", "concat('L', id) AS lead_id", "TIMESTAMP_NTZ'2024-03-02 10:00:00' AS created_at"
    )
    features, _, _ = propensity.lead_history_features(visits, leads)
    assert [round(r.log_visits, 6) for r in features.collect()] == [round(math.log1p(5), 6)] * 10
    assert 50 <= kept[0].count() < 500
