"""Dashboard economics: cost attached to attributed visits, profit and ROI.

These reports follow the dashboard's own cost model, which differs from the
campaign table's complete spend: each visitor's last non-organic visit looks
up the spend of its own day and exact UTM triple, taking the first platform
in priority order (Yandex, then VK) that has a line for the key.  Spend on
days without an attributed visit, on keys with a NULL part, and VK spend on
keys Yandex also has, is never seen; ``spend_reconciliation`` measures it.

The funnel is then grouped by (UTM triple, cost value) and summed up, so two
days of one campaign with equal spend count that spend once.  The reports
keep this definition on purpose; ``campaign_daily_roi`` and
``monthly_source_economics`` use complete spend instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date
from adcredit.functions.numbers import percent, rounded_ratio
from adcredit.functions.rules import is_not_organic
from adcredit.operators.attribution import attribute_one_lead, last_visit_per_visitor
from adcredit.operators.funnel import cost_funnel, rollup_cost_funnel
from adcredit.operators.spend import UTM, attach_daily_cost, tag_platforms
from adcredit.plans import sqltext as S
from adcredit.sources import read_ads, read_leads, read_sessions

COSTED_COLUMNS = [
    "visitor_id", "visit_date", *UTM, "lead_id", "amount", "closing_reason", "cost",
]


def costed_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = read_sessions(spark, tables_dir)
    attributed = attribute_one_lead(sessions, read_leads(spark, tables_dir), is_not_organic)
    return attach_daily_cost(attributed, read_ads(spark, tables_dir)).select(*COSTED_COLUMNS)


def attributed_visits_with_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's last non-organic visit and lead, with that day's campaign cost."""
    return costed_visits(spark, tables_dir)


def campaign_cost_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per UTM triple and attached daily cost value."""
    return cost_funnel(costed_visits(spark, tables_dir)).select(
        *UTM, "cost", "visitors_cnt", "leads_cnt", "purchases_cnt", "revenue_amt"
    )


def roi_by_source(funnel: DataFrame) -> DataFrame:
    """Return on ad spend per source, from the funnel per UTM triple and daily cost."""
    totals = rollup_cost_funnel(funnel, ["utm_source"])
    kept = totals.filter((F.col("total_purchases") > 0) & (F.col("total_cost") > 0))
    return kept.select(
        "utm_source",
        "total_visitors",
        "total_cost",
        "total_leads",
        percent("total_leads", "total_visitors").alias("users_to_leads_percent"),
        percent("total_purchases", "total_leads").alias("leads_to_purchases_percent"),
        "total_purchases",
        "total_revenue",
        (F.col("total_revenue") - F.col("total_cost")).alias("total_profit"),
        percent(F.col("total_revenue") - F.col("total_cost"), "total_cost").alias("roi"),
        rounded_ratio("total_cost", "total_visitors").alias("cpu"),
        rounded_ratio("total_cost", "total_leads").alias("cpl"),
        rounded_ratio("total_cost", "total_purchases").alias("cppu"),
    )


def source_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel, profit, ROI and unit costs per source with cost and purchases."""
    return roi_by_source(cost_funnel(costed_visits(spark, tables_dir)))


def profit_by_campaign(funnel: DataFrame) -> DataFrame:
    """Profit per UTM triple, from the funnel per UTM triple and daily cost."""
    totals = rollup_cost_funnel(funnel, UTM)
    kept = totals.filter(F.col("total_cost") > 0)
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0))
    return kept.select(
        *UTM,
        "total_visitors",
        "total_cost",
        "total_leads",
        percent("total_leads", "total_visitors").alias("users_to_leads_percent"),
        F.when(F.col("total_purchases") == 0, F.lit(0.0))
        .otherwise(percent("total_purchases", "total_leads"))
        .alias("leads_to_purchases_percent"),
        "total_purchases",
        revenue.alias("total_revenue"),
        (revenue - F.col("total_cost")).alias("total_profit"),
    )


def campaign_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel and profit per funded UTM triple, campaigns without sales included."""
    return profit_by_campaign(cost_funnel(costed_visits(spark, tables_dir)))


def spend_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform: all spend, spend the dashboard's cost lookup attaches, and the rest.

    Touched keys are the (day, triple) of each visitor's last non-organic
    visit; Yandex spend on a touched key is attached, VK spend only where
    Yandex has no line for the key.  Both platforms' spend is reduced to one row
    per key and joined with the touched keys once.
    """
    key = ["cost_day", *UTM]
    touched = (
        last_visit_per_visitor(read_sessions(spark, tables_dir), is_not_organic)
        .select(calendar_date("visit_date").alias("cost_day"), *UTM)
        .dropna()
        .distinct()
        .withColumn("touched", F.lit(True))
    )
    is_ya, is_vk = (F.col("ad_platform") == name for name in ("yandex", "vk"))
    spend = (
        tag_platforms(read_ads(spark, tables_dir))
        .groupBy(F.col("campaign_date").alias("cost_day"), *UTM)
        .agg(
            F.sum(F.when(is_ya, F.col("daily_spent"))).alias("yandex"),
            F.sum(F.when(is_vk, F.col("daily_spent"))).alias("vk"),
            F.count_if(is_ya).alias("yandex_lines"),
        )
    )
    attached = {"yandex": F.col("touched"), "vk": F.col("touched") & (F.col("yandex_lines") == 0)}
    per_platform = [
        F.struct(
            F.lit(name).alias("ad_platform"),
            F.coalesce(F.sum(name), F.lit(0)).alias("total_spend"),
            F.coalesce(F.sum(F.when(counts, F.col(name))), F.lit(0)).alias("attached_spend"),
        )
        for name, counts in attached.items()
    ]
    out = spend.join(touched, key, "left").agg(F.array(*per_platform).alias("platforms")).select(F.inline("platforms"))
    return out.withColumn("dropped_spend", F.col("total_spend") - F.col("attached_spend"))


_COST_LOOKUP = """
(SELECT campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS cost
 FROM {table} WHERE campaign_date IS NOT NULL AND utm_source IS NOT NULL
   AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
 GROUP BY ALL)
"""

ATTRIBUTED_VISITS_WITH_COST_SQL = f"""
SELECT a.visitor_id, a.visit_date, a.utm_source, a.utm_medium, a.utm_campaign,
       a.lead_id, a.amount, a.closing_reason, CAST(coalesce(y.cost, v.cost) AS BIGINT) AS cost
FROM ({S.one_lead(S.NOT_ORGANIC)}) a
LEFT JOIN {_COST_LOOKUP.format(table="ya_ads")} y
  ON y.campaign_date = CAST(a.visit_date AS DATE) AND y.utm_source = a.utm_source
 AND y.utm_medium = a.utm_medium AND y.utm_campaign = a.utm_campaign
LEFT JOIN {_COST_LOOKUP.format(table="vk_ads")} v
  ON v.campaign_date = CAST(a.visit_date AS DATE) AND v.utm_source = a.utm_source
 AND v.utm_medium = a.utm_medium AND v.utm_campaign = a.utm_campaign
"""

CAMPAIGN_COST_FUNNEL_SQL = f"""
SELECT utm_source, utm_medium, utm_campaign, cost,
       count(DISTINCT visitor_id) AS visitors_cnt, count(DISTINCT lead_id) AS leads_cnt,
       count(CASE WHEN {S.SALE_ONLY} THEN 1 END) AS purchases_cnt,
       CAST(sum(amount) AS BIGINT) AS revenue_amt
FROM ({ATTRIBUTED_VISITS_WITH_COST_SQL})
GROUP BY ALL
"""

_ROLLED = """
SELECT {keys}, CAST(sum(visitors_cnt) AS BIGINT) AS v, CAST(sum(cost) AS BIGINT) AS c,
       CAST(sum(leads_cnt) AS BIGINT) AS l, CAST(sum(purchases_cnt) AS BIGINT) AS p,
       CAST(sum(revenue_amt) AS BIGINT) AS r
FROM ({funnel}) GROUP BY ALL
"""

SOURCE_ROI_SQL = f"""
SELECT utm_source, v, c, l, {S.pct("l", "v")}, {S.pct("p", "l")}, p, r, r - c,
       {S.pct("r - c", "c")}, {S.ratio("c", "v")}, {S.ratio("c", "l")}, {S.ratio("c", "p")}
FROM ({_ROLLED.format(keys="utm_source", funnel=CAMPAIGN_COST_FUNNEL_SQL)})
WHERE p > 0 AND c > 0
"""

CAMPAIGN_PROFIT_SQL = f"""
SELECT utm_source, utm_medium, utm_campaign, v, c, l, {S.pct("l", "v")},
       CASE WHEN p = 0 THEN 0.0 ELSE {S.pct("p", "l")} END, p, coalesce(r, 0), coalesce(r, 0) - c
FROM ({_ROLLED.format(keys="utm_source, utm_medium, utm_campaign", funnel=CAMPAIGN_COST_FUNNEL_SQL)})
WHERE c > 0
"""

_TOUCHED = f"""
(SELECT DISTINCT CAST(visit_date AS DATE) AS d, utm_source, utm_medium, utm_campaign
 FROM ({S.last_visit(S.NOT_ORGANIC)})
 WHERE visit_date IS NOT NULL AND utm_source IS NOT NULL AND utm_medium IS NOT NULL
   AND utm_campaign IS NOT NULL)
"""

SPEND_RECONCILIATION_SQL = f"""
WITH t AS {_TOUCHED},
ya AS (SELECT * FROM ya_ads y WHERE EXISTS (SELECT 1 FROM t WHERE t.d = y.campaign_date
        AND t.utm_source = y.utm_source AND t.utm_medium = y.utm_medium AND t.utm_campaign = y.utm_campaign)),
vk AS (SELECT * FROM vk_ads v WHERE EXISTS (SELECT 1 FROM t WHERE t.d = v.campaign_date
        AND t.utm_source = v.utm_source AND t.utm_medium = v.utm_medium AND t.utm_campaign = v.utm_campaign)
       AND NOT EXISTS (SELECT 1 FROM ya_ads y WHERE y.campaign_date = v.campaign_date
        AND y.utm_source = v.utm_source AND y.utm_medium = v.utm_medium AND y.utm_campaign = v.utm_campaign))
SELECT 'yandex', CAST(coalesce((SELECT sum(daily_spent) FROM ya_ads), 0) AS BIGINT) AS t,
       CAST(coalesce((SELECT sum(daily_spent) FROM ya), 0) AS BIGINT) AS a,
       CAST(coalesce((SELECT sum(daily_spent) FROM ya_ads), 0) - coalesce((SELECT sum(daily_spent) FROM ya), 0) AS BIGINT)
UNION ALL
SELECT 'vk', CAST(coalesce((SELECT sum(daily_spent) FROM vk_ads), 0) AS BIGINT),
       CAST(coalesce((SELECT sum(daily_spent) FROM vk), 0) AS BIGINT),
       CAST(coalesce((SELECT sum(daily_spent) FROM vk_ads), 0) - coalesce((SELECT sum(daily_spent) FROM vk), 0) AS BIGINT)
"""
