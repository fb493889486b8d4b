"""Propensity jobs: which leads end in a purchase, which visitors leave a lead.

Each job builds one feature row per lead or visitor, stores that table (this
cuts the lineage of the joins and windows behind it, so a lost executor
re-reads Parquet instead of recomputing them), trains a logistic model on it,
saves the fitted pipeline and stores the scores of every row.  Scores are
calibrated in the large: their mean is the label rate.
"""

from __future__ import annotations

from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.functions.dates import week_start
from adcredit.functions.rules import sale_or_won
from adcredit.operators.propensity import (
    fit_propensity,
    lead_history_features,
    score,
    visitor_features,
)
from adcredit.plans.leads import current_leads, source_scope
from adcredit.sources import read_leads, read_sessions
from adcredit.sources.sinks import output_path, store, write_table

LABEL = "label"
WEEKS_AT_ONCE = 4


def _train_and_score(
    spark: SparkSession,
    name: str,
    labelled: DataFrame,
    numeric: list[str],
    categorical: list[str],
    key: str,
    score_name: str,
) -> DataFrame:
    features = write_table(labelled, output_path(spark, f"{name}/features"))
    data = features.select(key, F.col(LABEL).cast("double").alias(LABEL), *numeric, *categorical)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_propensity(data, numeric, categorical, LABEL, output_path(spark, f"{name}/model"))
        return store(spark, score(model, data, key, score_name), f"{name}/scores")
    finally:
        data.unpersist()


def lead_purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each lead (its newest exported state) ends in a purchase.

    Label: closing reason 'successful sale' or status 142.  Features come
    only from the lead's creation time and its visitor's visits at or before
    it; the lead's outcome columns and amount are never features.
    """
    leads = current_leads(spark, tables_dir)
    features, numeric, categorical = lead_history_features(read_sessions(spark, tables_dir), leads)
    labels = leads.select("lead_id", sale_or_won().cast("int").alias(LABEL))
    labelled = features.join(labels, "lead_id")
    return _train_and_score(
        spark, "lead_purchase_propensity", labelled, numeric, categorical, "lead_id", "purchase_probability"
    )


def lead_scoring_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well purchase scores would have done: each week's leads scored by a model of earlier weeks only.

    One row per ISO week of lead creation with the scores' AUC, mean and squared
    error.  The first week has no earlier leads to learn from, so no scores.  The
    score of every other lead is stored.
    """
    leads = current_leads(spark, tables_dir)
    features, numeric, categorical = lead_history_features(read_sessions(spark, tables_dir), leads)
    labels = leads.select("lead_id", sale_or_won().cast("double").alias(LABEL), week_start("created_at").alias("week"))
    folder = output_path(spark, f"lead_scoring_backtest/src={source_scope(tables_dir)}")
    data = write_table(features.join(labels, "lead_id").na.fill(0.0, [LABEL]), f"{folder}/features").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        weeks = [r.week for r in data.select("week").distinct().orderBy("week").collect() if r.week]

        def score_week(week: date) -> DataFrame:
            model = fit_propensity(data.where(F.col("week") < week), numeric, categorical, LABEL, f"{folder}/models/{week}")
            scores = score(model, data.where(F.col("week") == week), "lead_id", "probability")
            return write_table(scores, f"{folder}/scores/{week}")

        # Learning is hundreds of short jobs in a row; several weeks at once fill the time between them.
        with ThreadPool(WEEKS_AT_ONCE) as pool:
            scores = pool.map(inheritable_thread_target(spark)(score_week), weeks[1:])
        scored = data.select("lead_id", F.lit(None).cast("double").alias("probability")).limit(0)
        for week_scores in scores:
            scored = scored.unionByName(week_scores)
        return ranking_quality(data.where("week IS NOT NULL").join(scored, "lead_id", "left"), "week", LABEL, "probability")
    finally:
        data.unpersist()


def ranking_quality(rows: DataFrame, group: str, label: str, probability: str) -> DataFrame:
    """Per ``group``: rows, positives, mean score, AUC (ties count half) and squared error of the scores.

    Rows are counted per distinct score first; a running sum then gives the
    negatives below each score, so no pairs are built.
    """
    won = F.col(label) == 1
    per_score = rows.groupBy(group, probability).agg(
        F.count(F.when(won, 1)).alias("pos"), F.count(F.when(~won, 1)).alias("neg")
    )
    below = Window.partitionBy(group).orderBy(probability).rowsBetween(Window.unboundedPreceding, -1)
    p, n = F.col(probability), F.col("pos") + F.col("neg")
    ranked = per_score.withColumn("below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    totals = ranked.groupBy(F.col(group).alias("week_start")).agg(
        F.sum(n).alias("leads"),
        F.sum("pos").alias("purchases"),
        (F.sum("pos") / F.sum(n)).alias("purchase_rate"),
        (F.sum(p * n) / F.sum(n)).alias("mean_probability"),
        F.sum(F.when(p.isNotNull(), F.col("pos") * (F.col("below") + F.col("neg") / 2))).alias("won_pairs"),
        (F.sum(F.col("pos") * (1 - p) ** 2 + F.col("neg") * p**2) / F.sum(n)).alias("brier_score"),
    )
    pairs = F.nullif(F.col("purchases") * (F.col("leads") - F.col("purchases")), F.lit(0))
    return totals.select(
        "week_start",
        "leads",
        "purchases",
        "purchase_rate",
        "mean_probability",
        (F.col("won_pairs") / pairs).alias("auc"),
        "brier_score",
    )


def visitor_lead_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each visitor (non-NULL visitor_id in the visits) leaves a lead.

    Label: the visitor_id occurs in the leads.  Features come only from the
    visitor's own visits.
    """
    features, numeric, categorical = visitor_features(read_sessions(spark, tables_dir))
    authors = (
        read_leads(spark, tables_dir)
        .filter(F.col("visitor_id").isNotNull())
        .select("visitor_id")
        .distinct()
        .withColumn(LABEL, F.lit(1))
    )
    labelled = features.join(authors, "visitor_id", "left").na.fill(0, [LABEL])
    return _train_and_score(
        spark, "visitor_lead_propensity", labelled, numeric, categorical, "visitor_id", "lead_probability"
    )
