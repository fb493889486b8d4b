"""Visit-history features and calibrated logistic propensity models.

Features are numeric summaries of visits (log-scaled counts, recency, spans)
plus categorical values (sources, mediums, hours) hashed into a fixed number
of slots, so the model's size does not grow with the number of distinct
sources or campaigns.

The model is Spark ML's logistic regression with an L2 penalty on the
coefficients only.  The intercept is not penalised, so at the optimum the
scores add up to the number of positive labels: the mean score equals the
label rate.  Training is a distributed tree aggregate per iteration; the
feature table is stored first and cached, so iterations re-read neither the
raw visits nor the joins behind it.

Lead histories ("visits of this visitor up to the lead") need the order of
a visitor's visits.  A window over the whole visitor would sort a crawler's
visits in one task, and a join of leads to visits would pair every lead with
every visit.  Instead, windows run inside ``(visitor, hour)`` buckets, and
per-bucket totals are summed over the visitor's earlier buckets, so each
task is bounded by a visitor's active hours.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date, epoch_micros
from adcredit.functions.rules import ORGANIC_MEDIUM, is_paid
from adcredit.operators.prefilter import probably_among
from adcredit.operators.sequences import hour_bucket

HASH_SLOTS = 256
REG_PARAM = 0.01
MAX_ITER = 200
TOLERANCE = 1e-9

_MICROS_PER_HOUR = 3_600_000_000
_MISSING = "(none)"


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def _log1p(c: Column) -> Column:
    return F.log1p(F.coalesce(c, F.lit(0)).cast("double"))


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(_MISSING))


def _hours(earlier: Column, later: Column) -> Column:
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(_MICROS_PER_HOUR))


def _share(part: str, whole: str = "visits") -> Column:
    return F.col(part) / F.col(whole)


def _last_visit(ts: Column, source: Column, medium: Column) -> Column:
    """Struct ordered by time first, so max() picks the latest visit."""
    return F.struct(ts.alias("t"), _text(source).alias("s"), _text(medium).alias("m"))


def visitor_features(sessions: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """One row of features per non-NULL visitor, from its visits alone.

    Returns (features, numeric column names, categorical column names).
    All aggregates are partial (map-side) aggregates, distinct counts are
    HyperLogLog sketches, and first/last visit picks are min/max of structs.
    """
    visits = sessions.filter(F.col("visitor_id").isNotNull())
    hour = F.hour("visit_date")
    first_last = F.struct("visit_date", _text(F.col("source")).alias("s"), _text(F.col("medium")).alias("m"))
    per_visitor = visits.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct(calendar_date("visit_date")).alias("active_days"),
        F.sum(_flag(is_paid("medium"))).alias("paid_visits"),
        F.sum(_flag(F.col("medium") == F.lit(ORGANIC_MEDIUM))).alias("organic_visits"),
        F.approx_count_distinct("source").alias("sources"),
        F.approx_count_distinct("campaign").alias("campaigns"),
        F.sum(_flag(F.col("content").isNotNull())).alias("content_visits"),
        F.sum(_flag((hour >= 9) & (hour < 19))).alias("daytime_visits"),
        F.min("visit_date").alias("first_at"),
        F.max("visit_date").alias("last_at"),
        F.min(first_last).alias("first"),
        F.max(first_last).alias("last"),
    )
    features = per_visitor.select(
        "visitor_id",
        _log1p(F.col("visits")).alias("log_visits"),
        _log1p(F.col("active_days")).alias("log_active_days"),
        _share("paid_visits").alias("paid_share"),
        _share("organic_visits").alias("organic_share"),
        _share("content_visits").alias("content_share"),
        _share("daytime_visits").alias("daytime_share"),
        _log1p(F.col("sources")).alias("log_sources"),
        _log1p(F.col("campaigns")).alias("log_campaigns"),
        _log1p(F.greatest(_hours(F.col("first_at"), F.col("last_at")), F.lit(0.0))).alias("log_span_hours"),
        F.concat(F.lit("fs="), F.col("first.s")).alias("first_source"),
        F.concat(F.lit("fm="), F.col("first.m")).alias("first_medium"),
        F.concat(F.lit("ls="), F.col("last.s")).alias("last_source"),
        F.concat(F.lit("lm="), F.col("last.m")).alias("last_medium"),
        F.concat(F.lit("h="), F.coalesce(F.hour("first_at").cast("string"), F.lit(_MISSING))).alias("first_hour"),
    )
    numeric = [
        "log_visits",
        "log_active_days",
        "paid_share",
        "organic_share",
        "content_share",
        "daytime_share",
        "log_sources",
        "log_campaigns",
        "log_span_hours",
    ]
    categorical = ["first_source", "first_medium", "last_source", "last_medium", "first_hour"]
    return features.na.fill(0.0, numeric), numeric, categorical


def lead_history_features(sessions: DataFrame, leads: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """One row of features per lead from its creation time and its visitor's earlier visits.

    ``leads`` holds one row per lead_id with visitor_id and created_at.  A
    visit counts when its visit_date is at or before created_at.  Leads
    without a visitor, a creation time or earlier visits get zero counts.
    """
    # Most visitors leave no lead; their visits needn't be put in order.
    visit_events = probably_among(sessions.filter(F.col("visit_date").isNotNull()), leads).select(
        "visitor_id",
        F.col("visit_date").alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("string").alias("lead_id"),
        F.lit(1).alias("is_visit"),
        _flag(is_paid("medium")).alias("paid"),
        _last_visit(F.col("visit_date"), F.col("source"), F.col("medium")).alias("last"),
    )
    lead_events = leads.filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "visitor_id",
        F.col("created_at").alias("t"),
        F.lit(1).alias("kind"),
        "lead_id",
        F.lit(0).alias("is_visit"),
        F.lit(0).alias("paid"),
        F.lit(None).cast(visit_events.schema["last"].dataType).alias("last"),
    )
    events = visit_events.unionByName(lead_events).withColumn("hb", hour_bucket("t"))

    # Running values inside a (visitor, hour) bucket; visits sort before a
    # lead of the same instant, so "at or before" holds.
    inside = Window.partitionBy("visitor_id", "hb").orderBy("t", "kind", "lead_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = events.select(
        "visitor_id",
        "hb",
        "kind",
        "lead_id",
        "t",
        F.sum("is_visit").over(inside).alias("visits_in"),
        F.sum("paid").over(inside).alias("paid_in"),
        F.min(F.when(F.col("kind") == 0, F.col("t"))).over(inside).alias("first_in"),
        F.max("last").over(inside).alias("last_in"),
    ).filter(F.col("kind") == 1)

    # Totals of every bucket, summed over the visitor's earlier buckets.
    totals = events.groupBy("visitor_id", "hb").agg(
        F.sum("is_visit").alias("n"),
        F.sum("paid").alias("p"),
        F.min(F.when(F.col("kind") == 0, F.col("t"))).alias("f"),
        F.max("last").alias("l"),
    )
    earlier = Window.partitionBy("visitor_id").orderBy("hb").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        "visitor_id",
        "hb",
        F.sum("n").over(earlier).alias("visits_before"),
        F.sum("p").over(earlier).alias("paid_before"),
        F.min("f").over(earlier).alias("first_before"),
        F.max("l").over(earlier).alias("last_before"),
    )
    history = running.join(prefix, ["visitor_id", "hb"]).select(
        "lead_id",
        (F.coalesce("visits_before", F.lit(0)) + F.col("visits_in")).alias("visits"),
        (F.coalesce("paid_before", F.lit(0)) + F.col("paid_in")).alias("paid"),
        F.least("first_before", "first_in").alias("first_at"),
        F.greatest("last_before", "last_in").alias("last"),
    )

    created = F.col("created_at")
    with_history = leads.select("lead_id", "visitor_id", "created_at").join(history, "lead_id", "left")
    features = with_history.select(
        "lead_id",
        _flag(F.col("visitor_id").isNotNull()).cast("double").alias("has_visitor"),
        _log1p(F.col("visits")).alias("log_visits"),
        _log1p(F.col("paid")).alias("log_paid_visits"),
        (F.coalesce(F.col("paid"), F.lit(0)) / F.greatest(F.coalesce(F.col("visits"), F.lit(0)), F.lit(1))).alias(
            "paid_share"
        ),
        _log1p(F.greatest(_hours(F.col("last.t"), created), F.lit(0.0))).alias("log_hours_since_last"),
        _log1p(F.greatest(_hours(F.col("first_at"), created), F.lit(0.0))).alias("log_hours_since_first"),
        F.concat(F.lit("ls="), _text(F.col("last.s"))).alias("last_source"),
        F.concat(F.lit("lm="), _text(F.col("last.m"))).alias("last_medium"),
        F.concat(F.lit("h="), _text(F.hour(created).cast("string"))).alias("lead_hour"),
        F.concat(F.lit("d="), _text(F.dayofweek(created).cast("string"))).alias("lead_weekday"),
    )
    numeric = [
        "has_visitor",
        "log_visits",
        "log_paid_visits",
        "paid_share",
        "log_hours_since_last",
        "log_hours_since_first",
    ]
    categorical = ["last_source", "last_medium", "lead_hour", "lead_weekday"]
    return features.na.fill(0.0, numeric), numeric, categorical


def propensity_pipeline(numeric: list[str], categorical: list[str], label: str) -> Pipeline:
    """Assemble numeric and hashed categorical features, then fit a logistic model."""
    hashed = FeatureHasher(inputCols=categorical, outputCol="_hashed", numFeatures=HASH_SLOTS)
    assembled = VectorAssembler(inputCols=[*numeric, "_hashed"], outputCol="_features")
    model = LogisticRegression(
        featuresCol="_features",
        labelCol=label,
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        predictionCol="_prediction",
        regParam=REG_PARAM,
        elasticNetParam=0.0,
        maxIter=MAX_ITER,
        tol=TOLERANCE,
        standardization=True,
        fitIntercept=True,
    )
    return Pipeline(stages=[hashed, assembled, model])


def fit_propensity(
    data: DataFrame, numeric: list[str], categorical: list[str], label: str, model_path: str
) -> PipelineModel:
    """Fit the pipeline on ``data`` (0/1 ``label``) and save it at ``model_path``."""
    fitted = propensity_pipeline(numeric, categorical, label).fit(data)
    fitted.write().overwrite().save(model_path)
    return fitted


def score(model: PipelineModel, data: DataFrame, key: str, name: str) -> DataFrame:
    """(key, probability of the positive class) for every row of ``data``."""
    return model.transform(data).select(key, vector_to_array("_probability")[1].alias(name))
