"""Attribution models side by side, and how last-click credit changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date, epoch_micros
from adcredit.functions.ordering import asc_nulls_last, latest_visit_key, pick_first
from adcredit.functions.rules import is_paid
from adcredit.operators.chains import markov_credit, touch_transitions
from adcredit.operators.sequences import HOUR_MICROS, by_hour
from adcredit.plans import sqltext as S
from adcredit.plans.leads import current_leads
from adcredit.plans.multitouch import TOUCH_ORDER, TOUCHES_SQL, paid_touches_before_first_lead
from adcredit.sources import read_sessions
from adcredit.sources.sinks import checkpoint_dir

MODELS = ["last_click", "first_click", "linear", "time_decay", "markov", "shapley"]

# Label of a missing source on a path; the leading NUL keeps it apart from any name.
_NO_SOURCE = "\0none"


def credit_by_source(touches: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Credit per source by five models, one unit for each converted visitor of ``touches``.

    ``touches`` has visitor_id, converted and the columns of a visit.  Touches are summed per
    (visitor, source, hour) first; weights are taken relative to the visitor's
    last hour, so they never all vanish, however long ago the touches were.
    """
    half_life = half_life_days * 24 * HOUR_MICROS
    key = F.struct(*asc_nulls_last(*TOUCH_ORDER))
    in_hour = F.pmod(epoch_micros("visit_date"), F.lit(HOUR_MICROS)) / F.lit(half_life)
    hours = (
        by_hour(touches.where("converted"))
        .groupBy("visitor_id", "source", "bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.pow(F.lit(2.0), in_hour)).alias("w"),
            F.min(key).alias("first"),
            F.max(key).alias("last"),
        )
    )
    visitor = Window.partitionBy("visitor_id")
    age = (F.col("bucket") - F.col("last_bucket")) * F.lit(HOUR_MICROS / half_life)
    sources = (
        hours.withColumn("last_bucket", F.max("bucket").over(visitor))
        .groupBy("visitor_id", "source")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("w") * F.pow(F.lit(2.0), age)).alias("w"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    shares = sources.select(
        "source",
        (F.col("last") == F.max("last").over(visitor)).cast("double").alias("last_click"),
        (F.col("first") == F.min("first").over(visitor)).cast("double").alias("first_click"),
        (F.col("n") / F.sum("n").over(visitor)).alias("linear"),
        (F.col("w") / F.sum("w").over(visitor)).alias("time_decay"),
        (F.lit(1.0) / F.count(F.lit(1)).over(visitor)).alias("shapley"),
    )
    return shares.groupBy("source").agg(*[F.sum(m).alias(m) for m in MODELS if m != "markov"])


def multi_touch_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit per source by six attribution models, with each model's rank change against last click."""
    checkpoint_dir(spark)
    touches = paid_touches_before_first_lead(spark, tables_dir).checkpoint()
    labelled = touches.withColumn("label", F.coalesce("source", F.lit(_NO_SOURCE)))
    markov = markov_credit(touch_transitions(labelled, "label", TOUCH_ORDER)).select(
        F.when(F.col("utm_source") != _NO_SOURCE, F.col("utm_source")).alias("utm_source"),
        F.col("credited_conversions").alias("markov"),
    )
    credit = credit_by_source(touches)
    every = markov.join(credit, markov["utm_source"].eqNullSafe(credit["source"]), "left").na.fill(0.0, MODELS)
    ranks = {m: F.rank().over(Window.orderBy(F.round(m, 6).desc())).cast("long") for m in MODELS}
    return every.select(
        "utm_source",
        *MODELS,
        ranks["last_click"].alias("last_click_rank"),
        *[(ranks["last_click"] - ranks[m]).alias(f"{m}_rank_change") for m in MODELS[1:]],
    )


def attribution_credit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads that each source gained and lost day by day under last-paid-click attribution.

    A lead is credited, if at all, on its own day, to the visitor's latest paid
    visit by the end of that day; it is lost on the visitor's next day with a
    paid visit, which is later than the lead.  So one row per visitor and day
    with paid visits, holding the next such day, settles every lead.
    """
    paid = read_sessions(spark, tables_dir).where(
        is_paid() & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()
    )
    days = pick_first(
        paid.withColumn("day", calendar_date("visit_date")), ["visitor_id", "day"], latest_visit_key(), ["visit_date", "source"]
    ).withColumn("next_day", F.lead("day").over(Window.partitionBy("visitor_id").orderBy("day")))
    leads = current_leads(spark, tables_dir).select(
        F.col("visitor_id").alias("lead_visitor"),
        "created_at",
        calendar_date("created_at").alias("lead_day"),
        F.coalesce("amount", F.lit(0)).alias("amount"),
    )
    credited = days.join(
        leads,
        (F.col("visitor_id") == F.col("lead_visitor"))
        & (F.col("lead_day") >= F.col("day"))
        & (F.col("next_day").isNull() | (F.col("lead_day") < F.col("next_day")))
        & (F.col("created_at") >= F.col("visit_date")),
    )
    changes = F.array(
        F.struct(F.col("lead_day").alias("as_of_date"), F.lit(1).alias("gained"), F.lit(0).alias("lost"), F.col("amount").alias("amount")),
        F.struct(F.col("next_day").alias("as_of_date"), F.lit(0).alias("gained"), F.lit(1).alias("lost"), (-F.col("amount")).alias("amount")),
    )
    daily = (
        credited.select(F.col("source").alias("utm_source"), F.explode(changes).alias("c"))
        .where(F.col("c.as_of_date").isNotNull())
        .groupBy("c.as_of_date", "utm_source")
        .agg(
            F.sum("c.gained").alias("gained_leads"),
            F.sum("c.lost").alias("lost_leads"),
            F.sum("c.amount").alias("amount"),
        )
    )
    so_far = Window.partitionBy("utm_source").orderBy("as_of_date")
    return daily.select(
        "as_of_date",
        "utm_source",
        "gained_leads",
        "lost_leads",
        F.sum(F.col("gained_leads") - F.col("lost_leads")).over(so_far).alias("credited_leads"),
        F.sum("amount").over(so_far).alias("credited_amount"),
    )


FIVE_MODELS_CREDIT_SQL = f"""
WITH t AS (
  SELECT p.*, pow(2.0, -(epoch_us(f.cutoff) - epoch_us(visit_date)) / 604800000000.0) AS w,
         row_number() OVER o AS i, count(*) OVER (PARTITION BY visitor_id) AS n
  FROM ({TOUCHES_SQL}) p
  LEFT JOIN (SELECT visitor_id, min(created_at) AS cutoff FROM leads GROUP BY 1) f USING (visitor_id)
  WINDOW o AS (PARTITION BY visitor_id ORDER BY visit_date, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST)),
u AS (SELECT *, sum(w) OVER (PARTITION BY visitor_id) AS ws FROM t),
k AS (SELECT visitor_id, count(*) AS k FROM (SELECT DISTINCT visitor_id, source FROM t) GROUP BY 1),
s AS (SELECT DISTINCT visitor_id, source, converted, k FROM t JOIN k USING (visitor_id)),
sh AS (SELECT source, sum(CASE WHEN converted THEN 1.0 / k ELSE 0 END) AS shapley FROM s GROUP BY 1)
SELECT u.source, sum(CASE WHEN converted AND i = n THEN 1.0 ELSE 0 END), sum(CASE WHEN converted AND i = 1 THEN 1.0 ELSE 0 END),
       sum(CASE WHEN converted THEN 1.0 / n ELSE 0 END), sum(CASE WHEN converted THEN w / ws ELSE 0 END), any_value(sh.shapley)
FROM u JOIN sh ON u.source IS NOT DISTINCT FROM sh.source GROUP BY 1
"""

ATTRIBUTION_CREDIT_HISTORY_SQL = f"""
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY file_row_number DESC) AS k FROM leads_ordered)
  WHERE k = 1 AND visitor_id IS NOT NULL),
v AS (SELECT * FROM sessions WHERE {S.PAID} AND visitor_id IS NOT NULL AND visit_date IS NOT NULL),
d AS (SELECT DISTINCT CAST(visit_date AS DATE) AS d FROM v UNION SELECT DISTINCT CAST(created_at AS DATE) FROM l),
b AS (
  SELECT visitor_id, CAST(visit_date AS DATE) AS day, visit_date, source FROM v QUALIFY row_number() OVER (
    PARTITION BY visitor_id, CAST(visit_date AS DATE)
    ORDER BY visit_date DESC, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST) = 1),
c AS (
  SELECT d.d, l.lead_id, coalesce(l.amount, 0) AS amount, l.created_at >= b.visit_date AS credited, b.source
  FROM l JOIN d ON d.d >= CAST(l.created_at AS DATE) JOIN b ON b.visitor_id = l.visitor_id AND b.day <= d.d
  QUALIFY row_number() OVER (PARTITION BY d.d, l.lead_id ORDER BY b.day DESC) = 1),
g AS (SELECT d, lead_id, amount, source FROM c WHERE credited),
n AS (SELECT d, lead(d) OVER (ORDER BY d) AS nxt FROM d),
e AS (
  SELECT g.d, g.source, 1 AS gained, 0 AS lost FROM g LEFT JOIN (SELECT n.nxt AS d, g.lead_id, g.source FROM g JOIN n USING (d)) p
    ON p.d = g.d AND p.lead_id = g.lead_id AND p.source IS NOT DISTINCT FROM g.source WHERE p.lead_id IS NULL
  UNION ALL
  SELECT n.nxt, g.source, 0, 1 FROM g JOIN n USING (d) LEFT JOIN g q
    ON q.d = n.nxt AND q.lead_id = g.lead_id AND q.source IS NOT DISTINCT FROM g.source
  WHERE q.lead_id IS NULL AND n.nxt IS NOT NULL),
h AS (SELECT d, source, sum(gained) AS gained, sum(lost) AS lost FROM e GROUP BY 1, 2),
a AS (SELECT d, source, count(*) AS leads, sum(amount) AS amount FROM g GROUP BY 1, 2)
SELECT h.d, h.source, CAST(h.gained AS BIGINT), CAST(h.lost AS BIGINT), coalesce(a.leads, 0), CAST(coalesce(a.amount, 0) AS BIGINT)
FROM h LEFT JOIN a ON a.d = h.d AND a.source IS NOT DISTINCT FROM h.source
"""
