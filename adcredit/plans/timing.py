"""How long advertising takes to work: leads by days since the spend, and by days since the first visit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date, epoch_micros
from adcredit.functions.ordering import earliest_visit_key, pick_first
from adcredit.operators.attribution import attribute_all_leads
from adcredit.operators.spend import UTM, sum_spend_by_day
from adcredit.sources import read_ads, read_leads, read_sessions
from adcredit.sources.sinks import checkpoint_dir

LONGEST_LAG = 14
DAY_MICROS = 86_400_000_000


def _same(left: DataFrame, right: DataFrame, keys: list[str]):
    return [left[k].eqNullSafe(right[k]) for k in keys]


def daily_panel(spend: DataFrame, leads: DataFrame) -> DataFrame:
    """``spend`` and ``leads`` of every campaign on every day between the first and last day with spend.

    ``spend`` has ``spend_date``, the UTM triple and ``total_cost``; ``leads`` has
    ``day``, the triple and ``leads``; one row per key in each.  What is missing is 0.
    """
    days = F.sequence(*[spend.agg(end("spend_date")).scalar() for end in (F.min, F.max)])
    keys = ["day", *UTM]
    panel = spend.select(*UTM).distinct().withColumn("days", days).select(*UTM, F.explode("days").alias("day"))
    spend = spend.withColumnRenamed("spend_date", "day")
    with_spend = panel.join(spend, _same(panel, spend, keys), "left").select(*[panel[k] for k in keys], "total_cost")
    return with_spend.join(leads, _same(with_spend, leads, keys), "left").select(
        *[with_spend[k] for k in keys],
        F.coalesce("total_cost", F.lit(0)).cast("double").alias("spend"),
        F.coalesce("leads", F.lit(0)).cast("double").alias("leads"),
    )


def lag_effects(panel: DataFrame, longest_lag: int = LONGEST_LAG) -> list[float | None]:
    """Leads that one unit of spend brings 0, 1, ... days later, beside a constant per campaign and one per day.

    The effects have the least squared error.  Every campaign has every day, so the
    constants drop out when the campaign's mean and then the day's are subtracted.
    What is left are sums of products, a fixed number of them whatever the size of
    the panel.  All effects are None if the data doesn't settle each of them.
    """
    lags = [f"lag{d}" for d in range(longest_lag + 1)]
    columns = [*lags, "leads"]
    campaign = Window.partitionBy(*UTM)
    shifted = panel.select(
        "day", *UTM, "leads", *[F.lag("spend", d, 0.0).over(campaign.orderBy("day")).alias(c) for d, c in enumerate(lags)]
    )
    within = shifted.select("day", *[(F.col(c) - F.avg(c).over(campaign)).alias(c) for c in columns]).checkpoint()
    means = within.groupBy("day").agg(*[F.avg(c).alias(f"{c}_mean") for c in columns])
    # One row a day of the calendar.
    centred = within.join(F.broadcast(means), "day").select(*[(F.col(c) - F.col(f"{c}_mean")).alias(c) for c in columns])
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = centred.agg(*[F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"s{i}_{j}") for i, j in pairs]).first()

    products = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total or 0.0
    scale = np.sqrt(products.diagonal()[:-1])
    if not scale.all():
        return [None] * len(lags)
    # Compared on one scale, so that the size of the budgets doesn't matter.
    between, with_leads = products[:-1, :-1] / np.outer(scale, scale), products[:-1, -1] / scale
    if np.linalg.matrix_rank(between, tol=1e-9, hermitian=True) < len(lags):
        return [None] * len(lags)
    return (np.linalg.solve(between, with_leads) / scale).tolist()


def spend_lag_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads per 1000 of ad spend on the same day and on each of the next 14 days, all campaigns together.

    Leads count on the day they are created, for the campaign of the last paid click.
    """
    checkpoint_dir(spark)
    credited = attribute_all_leads(read_sessions(spark, tables_dir), read_leads(spark, tables_dir))
    leads = credited.groupBy(calendar_date("created_at").alias("day"), *UTM).agg(F.count_distinct("lead_id").alias("leads"))
    effects = lag_effects(daily_panel(sum_spend_by_day(read_ads(spark, tables_dir)), leads).checkpoint())
    rows = [(lag, None if effect is None else 1000 * effect) for lag, effect in enumerate(effects)]
    return spark.createDataFrame(rows, "lag_days int, leads_per_1000 double")


def time_to_lead_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each source's visitors who have left a lead so many days after their first visit.

    Visitors without a lead stay in the count until the last lead of the export,
    when it is no longer known what they do (the Kaplan-Meier estimate).  So a
    source with many recent visitors doesn't look worse than it is.
    """
    visits = read_sessions(spark, tables_dir).dropna(subset=["visitor_id", "visit_date"])
    leads = read_leads(spark, tables_dir).dropna(subset=["visitor_id", "created_at"]).select("visitor_id", "created_at")
    entered = pick_first(visits, ["visitor_id"], earliest_visit_key(), ["visit_date", "source"])
    end = leads.agg(F.max("created_at")).scalar()
    later = leads.withColumnRenamed("visitor_id", "lead_visitor")
    visitors = (
        entered.join(later, (entered["visitor_id"] == later["lead_visitor"]) & (later["created_at"] >= entered["visit_date"]), "left")
        .groupBy("visitor_id", "visit_date", "source")
        .agg(F.min("created_at").alias("lead_at"))
        .withColumn("end", end)
        .where("visit_date <= end")
    )
    waited = F.floor((epoch_micros(F.coalesce("lead_at", "end")) - epoch_micros("visit_date")) / DAY_MICROS).cast("int")
    by_day = visitors.groupBy(F.col("source").alias("utm_source"), waited.alias("day")).agg(
        F.count("*").alias("visitors"), F.count("lead_at").alias("leads")
    )
    source = Window.partitionBy("utm_source")
    so_far = source.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        by_day.withColumn("at_risk", F.sum("visitors").over(source.orderBy(F.desc("day"))))
        .where("leads > 0")
        .select("utm_source", "day", "at_risk", "leads", (1 - F.product(1 - F.col("leads") / F.col("at_risk")).over(so_far)).alias("lead_share"))
    )


TIME_TO_LEAD_CURVE_SQL = """
WITH l AS (SELECT visitor_id, created_at FROM leads WHERE visitor_id IS NOT NULL AND created_at IS NOT NULL),
e AS (
  SELECT visitor_id, visit_date, source FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date, source NULLS LAST) = 1
), v AS (
  SELECT source, visit_date, (SELECT max(created_at) FROM l) AS ending,
         (SELECT min(created_at) FROM l WHERE l.visitor_id = e.visitor_id AND created_at >= visit_date) AS lead_at
  FROM e WHERE visit_date <= (SELECT max(created_at) FROM l)
), t AS (
  SELECT source, lead_at, (epoch_us(coalesce(lead_at, ending)) - epoch_us(visit_date)) // 86400000000 AS day FROM v
), d AS (SELECT source, day, count(*) AS leads FROM t WHERE lead_at IS NOT NULL GROUP BY ALL),
r AS (
  SELECT d.source, d.day, d.leads, count(*) AS at_risk
  FROM d JOIN t ON d.source IS NOT DISTINCT FROM t.source AND t.day >= d.day GROUP BY ALL
)
SELECT source, CAST(day AS INT), at_risk, leads,
       1 - product(1 - leads / at_risk) OVER (PARTITION BY source ORDER BY day)
FROM r
"""
