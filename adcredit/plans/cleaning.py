"""Reports on cleaned data: crawlers set aside, people in place of cookies, tags in one spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date
from adcredit.functions.rules import is_paid, sale_or_won
from adcredit.operators.spend import SPEND_KEY, UTM, daily_ad_spend, sum_spend_by_day
from adcredit.operators.state import latest_per_key
from adcredit.plans import sqltext as S
from adcredit.plans.analysis import MAX_DAILY_VISITS, normalize_tag
from adcredit.plans.leads import source_scope
from adcredit.plans.people import people_of
from adcredit.sources import read_ads, read_lead_opens, read_leads, read_sessions
from adcredit.sources.sinks import checkpoint_dir, store
from adcredit.sources.tables import ORDER_COLUMNS

TAG = ["source", "medium", "campaign"]
DAILY_KEY = ["visit_date", *UTM]


def crawlers(sessions: DataFrame, visits: str = "1", max_daily_visits: int = MAX_DAILY_VISITS) -> DataFrame:
    """The distinct ``visitor_id`` values with more than ``max_daily_visits`` visits on some date.

    ``visits`` is an SQL expression for how many visits a row of ``sessions`` stands for.
    """
    return (
        sessions.dropna(subset=["visitor_id", "visit_date"])
        .groupBy("visitor_id", calendar_date("visit_date").alias("day"))
        .agg(F.sum(F.expr(visits)).alias("visits"))
        .where(F.col("visits") > max_daily_visits)
        .select("visitor_id")
        .distinct()
    )


def invalid_click_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad money that paid for crawlers' clicks, per platform, day and campaign: evidence for a refund.

    A click is a recorded visit; exact repeats of a row are one click.  The spend of
    a day and tag is shared evenly by its clicks.
    """
    checkpoint_dir(spark)
    sessions = read_sessions(spark, tables_dir)
    # Repeats are counted first, then a visitor's clicks on one tag and day: a crawler is left with few rows.
    distinct = sessions.groupBy(*sessions.columns).agg(F.count("*").alias("rows"))
    clicks = (
        distinct.groupBy("visitor_id", calendar_date("visit_date").alias("visit_date"), *TAG)
        .agg(F.count("*").alias("clicks"), F.sum("rows").alias("rows"))
        .checkpoint()
    )
    flagged = clicks.join(crawlers(clicks, "rows").withColumn("crawler", F.lit(True)), "visitor_id", "left")
    per_tag = flagged.groupBy("visit_date", *TAG).agg(
        F.sum("clicks").alias("clicks"), F.sum(F.when(F.col("crawler"), F.col("clicks"))).alias("invalid_clicks")
    )
    spend = daily_ad_spend(read_ads(spark, tables_dir)).where("daily_spent > 0")
    same = [spend[a].eqNullSafe(per_tag[b]) for a, b in zip(SPEND_KEY, ["visit_date", *TAG])]
    return spend.join(per_tag.where("invalid_clicks > 0"), same).select(
        "ad_platform",
        *SPEND_KEY,
        "clicks",
        "invalid_clicks",
        F.col("daily_spent").alias("total_cost"),
        (F.col("daily_spent") * F.col("invalid_clicks") / F.col("clicks")).alias("invalid_cost"),
    )


def credited_visits(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Each lead with the tags and time of its person's latest visit at or before it; leads without one are left out.

    ``visits`` has ``person_id, visit_date`` and the UTM triple, ``leads`` has
    ``person_id, created_at`` and more.  Visits and leads are put in one order, in
    which each lead looks back, so no lead is paired with all visits of its person.
    Of visits at the same time the one with the smallest tags counts, NULLs last.
    """
    visit = F.struct("visit_date", *UTM)
    events = visits.select("person_id", F.col("visit_date").alias("at"), F.lit(0).alias("kind"), *UTM, visit.alias("visit")).unionByName(
        leads.select("person_id", F.col("created_at").alias("at"), F.lit(1).alias("kind"), F.struct(*leads.columns).alias("lead")),
        allowMissingColumns=True,
    )
    in_order = Window.partitionBy("person_id").orderBy("at", "kind", *[F.desc_nulls_first(c) for c in UTM])
    before = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked_back = events.select("kind", "lead", F.last("visit", ignorenulls=True).over(before).alias("visit"))
    return looked_back.where("kind = 1 AND visit IS NOT NULL").select("visit.*", "lead.*")


def clean_campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors, leads, revenue and cost per day and UTM triple, on cleaned data.

    Rows of crawlers are stored as ``set_aside`` with the reason and count nowhere.
    Visitors are people, whatever number of devices they use.  Leads count in their
    newest exported state, for the paid visit before them.  Tags are compared
    without case and outer white space.
    """
    checkpoint_dir(spark)
    scope = f"src={source_scope(tables_dir)}"
    raw = {
        "sessions": read_sessions(spark, tables_dir),
        "leads": read_leads(spark, tables_dir, stored_order=True),
        "lead_opens": read_lead_opens(spark, tables_dir),
    }
    # Read back from its files, the list has a known size: a short one is sent to the rows, which then stay where they are.
    found = store(spark, crawlers(raw["sessions"]), f"set_aside/visitors/{scope}")
    kept = {}
    for name, rows in raw.items():
        store(spark, rows.join(found, "visitor_id", "left_semi").withColumn("reason", F.lit("crawler")), f"set_aside/{name}/{scope}")
        kept[name] = rows.join(found, "visitor_id", "left_anti")

    visitors, lead_people = people_of(kept["sessions"], kept["leads"], kept["lead_opens"])
    tags = [normalize_tag(F.col(t)).alias(u) for t, u in zip(TAG, UTM)]
    visits = (
        kept["sessions"]
        .dropna(subset=["visitor_id", "visit_date"])
        .select("visitor_id", "visit_date", *tags)
        .where(is_paid("utm_medium"))
        .join(visitors, "visitor_id")
        .select("person_id", "visit_date", *UTM)
        .checkpoint()
    )
    state = ["created_at", "amount", "closing_reason", "status_id"]
    leads = latest_per_key(kept["leads"], "lead_id", ORDER_COLUMNS, state).join(lead_people, "lead_id").select("lead_id", "person_id", *state)

    day = calendar_date("visit_date").alias("visit_date")
    visited = visits.groupBy(day, *UTM).agg(F.count_distinct("person_id").alias("visitors_count"))
    earned = credited_visits(visits, leads).groupBy(day, *UTM).agg(
        F.count("*").alias("leads_count"), F.count_if(sale_or_won()).alias("purchases_count"), F.sum("amount").alias("revenue")
    )
    ads = {
        platform: lines.withColumns({u: normalize_tag(F.col(u)) for u in UTM}) for platform, lines in read_ads(spark, tables_dir).items()
    }
    spent = sum_spend_by_day(ads).withColumnRenamed("spend_date", "visit_date")
    # Three tables with one row a key each; put under each other, they need one aggregate and no outer joins.
    merged = visited.unionByName(earned, allowMissingColumns=True).unionByName(spent, allowMissingColumns=True)
    measures = ["visitors_count", "total_cost", "leads_count", "purchases_count", "revenue"]
    report = merged.groupBy(*DAILY_KEY).agg(*[F.sum(m).alias(m) for m in measures])
    no_leads = {m: F.when(F.col("visitors_count").isNotNull(), F.coalesce(m, F.lit(0))) for m in ("leads_count", "purchases_count")}
    return store(spark, report.withColumns(no_leads), f"clean_campaign_performance/{scope}")


INVALID_CLICK_SPEND_SQL = f"""
WITH bad AS (
  SELECT DISTINCT visitor_id FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
  GROUP BY visitor_id, CAST(visit_date AS DATE) HAVING count(*) > {MAX_DAILY_VISITS}
), c AS (
  SELECT CAST(visit_date AS DATE) AS day, source, medium, campaign, count(*) AS clicks,
         count(*) FILTER (visitor_id IN (SELECT visitor_id FROM bad)) AS invalid
  FROM (SELECT DISTINCT * FROM sessions) GROUP BY ALL
), s AS (
  SELECT ad_platform, campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS cost
  FROM {S.ALL_SPEND} GROUP BY ALL
)
SELECT ad_platform, campaign_date, utm_source, utm_medium, utm_campaign, clicks, invalid, cost, cost * invalid / clicks
FROM s JOIN c ON day = campaign_date AND source IS NOT DISTINCT FROM utm_source
  AND medium IS NOT DISTINCT FROM utm_medium AND campaign IS NOT DISTINCT FROM utm_campaign
WHERE cost > 0 AND invalid > 0
"""
