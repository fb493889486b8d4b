"""Planning operators: daily visit forecasts and spend response curves.

Forecasts are fitted per channel by ``applyInPandas``.  A group is one
channel's daily visit counts, so its size is bounded by the number of days
in the history, not by the number of visits; the counting itself is
a Spark aggregate.

Response curves are fitted with Spark aggregates only.  Each campaign's
curve is ``revenue = a * ln(1 + spend / s)``, concave with diminishing
returns, where ``s`` is the campaign's median daily spend.  For a fixed
``s`` the least-squares ``a`` and the fit's R² follow from a handful of sums.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 28
PENALTY_DAYS = 1.0
Z_90 = 1.6449

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("visits_forecast", T.DoubleType()),
        T.StructField("visits_low", T.DoubleType()),
        T.StructField("visits_high", T.DoubleType()),
        T.StructField("history_days", T.IntegerType()),
    ]
)


def _design(ages: np.ndarray, weekdays: np.ndarray) -> np.ndarray:
    """Intercept, linear trend per horizon, and an effect for each weekday."""
    return np.column_stack([np.ones(len(ages)), -ages / HORIZON_DAYS, *(weekdays == d for d in range(7))]).astype(float)


def fit_channel(history: pd.DataFrame, end: dt.date, horizon: int) -> pd.DataFrame:
    """Forecast one channel from (day, visits) rows; days without visits count as zero."""
    source, medium = history["utm_source"].iloc[0], history["utm_medium"].iloc[0]
    counts = history[history["day"] <= end].groupby("day")["visits"].sum()
    first = min(counts.index, default=end)
    ages = np.arange((end - first).days, -1, -1)
    y = np.array([float(counts.get(end - dt.timedelta(days=int(k)), 0)) for k in ages])
    weight = 0.5 ** (ages / HALF_LIFE_DAYS)
    X = _design(ages, np.array([(end - dt.timedelta(days=int(k))).weekday() for k in ages]))
    # The penalty holds trend and weekday effects near zero until enough days speak for them.
    penalty = np.diag([0.0] + [PENALTY_DAYS] * (X.shape[1] - 1))
    coef = np.linalg.solve(X.T @ (weight[:, None] * X) + penalty, X.T @ (weight * y))
    # As if one day more had missed by the root of the mean: a short history is an uncertain one.
    sigma = float(np.sqrt((np.sum(weight * (y - X @ coef) ** 2) + max(coef[0], 1.0)) / weight.sum()))

    ahead = [end + dt.timedelta(days=k) for k in range(1, horizon + 1)]
    pred = np.maximum(_design(-np.arange(1, horizon + 1), np.array([d.weekday() for d in ahead])) @ coef, 0.0)
    return pd.DataFrame(
        {
            "utm_source": source,
            "utm_medium": medium,
            "forecast_date": ahead,
            "visits_forecast": pred,
            "visits_low": np.maximum(pred - Z_90 * sigma, 0.0),
            "visits_high": pred + Z_90 * sigma,
            "history_days": len(ages),
        }
    )


def last_busy_day(daily: DataFrame) -> dt.date | None:
    """The latest day with at least a hundredth of a usual day's visits, so that a few misdated rows do not count."""
    days = daily.groupBy("day").agg(F.sum("visits").alias("visits"))
    usual = days.agg(F.percentile_approx("visits", 0.5)).first()[0]
    return days.where(F.col("visits") * 100 >= F.lit(usual or 0)).agg(F.max("day")).first()[0]


def forecast_daily_visits(daily: DataFrame, end: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per (utm_source, utm_medium): daily visits for the ``horizon`` days after ``end``.

    ``daily`` has utm_source, utm_medium, day (date) and visits.  Every channel is
    fitted by the same model over its whole history up to ``end``: a trend and
    weekday effects, both penalised, with a day's weight halved every
    ``HALF_LIFE_DAYS``.  The band is a 90% interval from the residual spread.
    A channel seen only after ``end`` is forecast from no visits.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_channel(pdf, end, horizon)

    return daily.groupBy("utm_source", "utm_medium").applyInPandas(fit, FORECAST_SCHEMA)


def response_curves(points: DataFrame, keys: list[str]) -> DataFrame:
    """Fit ``revenue = a * ln(1 + spend / s)`` per ``keys`` from daily (spend, revenue) points.

    ``points`` has the keys, ``spend`` (> 0) and ``revenue`` per day.  ``s``
    is the group's median daily spend (percentile over the group's days, a
    window bounded by its number of days).  R² is measured against the
    group's mean revenue; the curve passes through zero, so R² is negative
    where a flat line fits better.  Returns the fit, the revenue and
    marginal ROI (extra revenue per extra unit of spend) at the average daily
    spend, and advice: spend more where the marginal ROI is above 1, less
    where it is below.  ``curve_scale_error`` is the standard error of ``a``,
    NULL for a single day, so readers can tell firm advice from weak.
    """
    by_group = Window.partitionBy(*keys)
    with_scale = points.withColumn("s", F.percentile("spend", 0.5).over(by_group))
    x = F.log1p(F.col("spend") / F.col("s"))
    y = F.col("revenue").cast("double")
    sums = with_scale.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("spend_days"),
        F.sum("spend").alias("total_spend"),
        F.sum("revenue").alias("total_revenue"),
        F.max("s").alias("half_saturation_spend"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        F.sum(y * y).alias("syy"),
        F.sum(y).alias("sy"),
    )
    a = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    sse = F.col("syy") - 2 * F.col("a") * F.col("sxy") + F.col("a") * F.col("a") * F.col("sxx")
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("spend_days")
    avg = F.col("total_spend") / F.col("spend_days")
    fitted = sums.withColumn("a", a).select(
        *keys,
        "spend_days",
        "total_spend",
        "total_revenue",
        avg.alias("avg_daily_spend"),
        "half_saturation_spend",
        F.col("a").alias("curve_scale"),
        F.when((F.col("spend_days") > 1) & (F.col("sxx") > 0), F.sqrt(F.greatest(sse, F.lit(0.0)) / (F.col("spend_days") - 1) / F.col("sxx"))).alias("curve_scale_error"),
        F.when(sst > 0, 1 - sse / sst).alias("r2"),
        (F.col("a") * F.log1p(avg / F.col("half_saturation_spend"))).alias("revenue_at_avg_spend"),
        (F.col("a") / (F.col("half_saturation_spend") + avg)).alias("marginal_roi_at_avg_spend"),
    )
    roi = F.col("marginal_roi_at_avg_spend")
    advice = (
        F.when(roi > 1, "increase")
        .when(roi < 1, "decrease")
        .otherwise("hold")
    )
    return fitted.withColumn("advice", advice)
