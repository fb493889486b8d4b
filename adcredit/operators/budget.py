"""Splitting an advertising budget over campaigns by their response curves.

A campaign's curve is ``floor + slope * size * ln(1 + spend / size)``, where
``size`` is its usual spend on a day with spend.  It rises ever more slowly, so
the best split is the one at which the next unit of money brings the same
revenue in every funded campaign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRIOR_DAYS = 5.0
"""The slope common to all campaigns weighs as much in each one's own as this many of its days."""


def _response(spend: Column, size: Column) -> Column:
    """Spend after diminishing returns; none where there is no spend."""
    return F.when(spend > 0, size * F.log1p(spend / size)).otherwise(0.0)


def revenue_curves(points: DataFrame, keys: list[str], days: int) -> DataFrame:
    """One curve per campaign: ``size, slope, floor`` beside its daily means.

    ``points`` has the keys, ``spend`` and ``revenue``, at most one row a day; the
    rest of the ``days`` had neither.  The slope is the least-squares one, drawn
    towards the slope of all campaigns together where few days speak for it.  It is
    never negative, nor so steep that no spend would mean negative revenue.  Each
    curve's mean over the days is the campaign's mean revenue.  A campaign that never
    spent has a flat curve and no ``size``.
    """
    size = F.avg(F.when(F.col("spend") > 0, F.col("spend"))).over(Window.partitionBy(*keys))
    response = _response(F.col("spend"), F.col("size"))
    means = (
        points.withColumn("size", size)
        .withColumn("response", response)
        .groupBy(*keys)
        .agg(
            F.first("size").alias("size"),
            *[
                (F.sum(value) / days).alias(name)
                for name, value in {
                    "spend": F.col("spend").cast("double"),
                    "revenue": F.col("revenue").cast("double"),
                    "response": F.col("response"),
                    "_squares": F.col("response") * F.col("response"),
                    "_products": F.col("response") * F.col("revenue"),
                }.items()
            ],
        )
        .withColumn("_spread", F.greatest(F.lit(0.0), F.col("_squares") - F.col("response") * F.col("response")))
        .withColumn("_together", F.col("_products") - F.col("response") * F.col("revenue"))
        .drop("_squares", "_products")
        .checkpoint()
    )
    spread, together, squares = means.agg(F.sum("_spread"), F.sum("_together"), F.sum(F.col("size") * F.col("size"))).first()
    if spread:
        prior = F.col("size") * F.col("size") * (PRIOR_DAYS / days * spread / squares)
        slope = (F.col("_together") + prior * max(0.0, together / spread)) / (F.col("_spread") + prior)
    else:
        slope = F.lit(0.0)
    steepest = F.greatest(F.lit(0.0), F.col("revenue")) / F.col("response")
    return (
        means.withColumn("slope", F.when(F.col("response") > 0, F.greatest(F.lit(0.0), F.least(slope, steepest))).otherwise(0.0))
        .withColumn("floor", F.col("revenue") - F.col("slope") * F.col("response"))
        .drop("_spread", "_together")
    )


def expected_revenue(spend: Column) -> Column:
    """The curve's revenue at a daily spend."""
    return F.col("floor") + F.col("slope") * F.coalesce(_response(spend, F.col("size")), F.lit(0.0))


def marginal_return(curves: DataFrame, budget: float) -> float:
    """Revenue of the next unit of money when ``budget`` is split best; 0 if no campaign responds to money.

    Starts with all campaigns and leaves out those whose first unit brings less
    than the funded ones' next, until none is left to go.  Each step is one sum over
    the curves, so their number does not matter to the caller.
    """
    level, funded = 0.0, float("inf")
    while True:
        n, worth, size = curves.where(F.col("slope") > level).agg(F.count("size"), F.sum(F.col("slope") * F.col("size")), F.sum("size")).first()
        if not n or n >= funded:
            return level
        level, funded = worth / (budget + size), n


def split_budget(curves: DataFrame) -> DataFrame:
    """Adds ``current`` and ``suggested`` daily spend and the ``marginal`` revenue there.

    The suggestions sum to the current spend of all campaigns; a campaign whose
    corrections exceed its spend counts as spending nothing.  Where no campaign
    responds to money, each keeps what it has.
    """
    curves = curves.withColumn("current", F.greatest(F.lit(0.0), F.col("spend"))).checkpoint()
    level = marginal_return(curves, curves.agg(F.sum("current")).first()[0] or 0.0)
    best = F.greatest(F.lit(0.0), F.col("size") * (F.col("slope") / level - 1)) if level else F.col("current")
    return curves.withColumn("suggested", F.coalesce(best, F.lit(0.0))).withColumn(
        "marginal", F.coalesce(F.col("slope") * F.col("size") / (F.col("size") + F.col("suggested")), F.lit(0.0))
    )
