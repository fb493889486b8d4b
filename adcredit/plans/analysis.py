"""Analyst reports on traffic, leads and spend beyond the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcredit.functions.dates import calendar_date, seconds_between, week_start
from adcredit.functions.numbers import percent
from adcredit.functions.ordering import latest_visit_key
from adcredit.functions.rules import is_not_organic, is_paid, sale_or_won
from adcredit.operators.attribution import attribute_all_leads, attribute_one_lead
from adcredit.operators.spend import UTM, tag_platforms
from adcredit.plans import sqltext as S
from adcredit.sources import read_ads, read_leads, read_sessions
from adcredit.sources.sinks import checkpoint_dir

# A visitor with more visits than this on one calendar day is treated as a crawler.
MAX_DAILY_VISITS = 50


def paid_rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors whose credited visit differs between the paid list and the not-organic rule.

    Both picks come out of one aggregate: ``min`` skips NULLs, so masking the
    struct with each rule gives each rule's latest visit in the same pass.
    """
    sessions = read_sessions(spark, tables_dir).filter(F.col("visitor_id").isNotNull())
    visit = F.struct(latest_visit_key().alias("k"), "visit_date", "source", "medium", "campaign")
    picks = sessions.groupBy("visitor_id").agg(
        F.min(F.when(is_paid(), visit)).alias("a"),
        F.min(F.when(is_not_organic(), visit)).alias("b"),
    )
    same = (
        F.col("a.visit_date").eqNullSafe(F.col("b.visit_date"))
        & F.col("a.source").eqNullSafe(F.col("b.source"))
        & F.col("a.medium").eqNullSafe(F.col("b.medium"))
        & F.col("a.campaign").eqNullSafe(F.col("b.campaign"))
    )
    differs = (F.col("a").isNull() != F.col("b").isNull()) | (F.col("a").isNotNull() & ~same)
    return picks.filter((F.col("a").isNotNull() | F.col("b").isNotNull()) & differs).select(
        "visitor_id",
        F.col("a.visit_date").alias("a_visit_date"),
        F.col("a.source").alias("a_source"),
        F.col("a.medium").alias("a_medium"),
        F.col("b.visit_date").alias("b_visit_date"),
        F.col("b.source").alias("b_source"),
        F.col("b.medium").alias("b_medium"),
    )


def _tag_values(df: DataFrame, columns: dict[str, str], count_name: str) -> DataFrame:
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(tag).alias("tag"), F.col(col).alias("variant")) for tag, col in columns.items()])
        ).alias("t")
    ).select("t.tag", "t.variant")
    return (
        stacked.filter(F.col("variant").isNotNull())
        .groupBy("tag", "variant")
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def normalize_tag(c) -> F.Column:
    """Stored tag without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def utm_tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTM tag values that differ only by case or surrounding white space.

    Values are counted per (tag, stored value) first, so the grouping by
    normalized value only sees the distinct values, never raw rows.
    """
    visits = _tag_values(
        read_sessions(spark, tables_dir),
        {"source": "source", "medium": "medium", "campaign": "campaign"},
        "visit_rows",
    )
    spend = _tag_values(
        tag_platforms(read_ads(spark, tables_dir)),
        {"source": "utm_source", "medium": "utm_medium", "campaign": "utm_campaign"},
        "spend_rows",
    )
    both = (
        visits.unionByName(spend, allowMissingColumns=True)
        .groupBy("tag", "variant")
        .agg(
            F.coalesce(F.sum("visit_rows"), F.lit(0)).alias("visit_rows"),
            F.coalesce(F.sum("spend_rows"), F.lit(0)).alias("spend_rows"),
        )
        .withColumn("normalized", normalize_tag(F.col("variant")))
    )
    group = Window.partitionBy("tag", "normalized")
    return (
        both.withColumn("variants", F.count(F.lit(1)).over(group))
        .filter(F.col("variants") >= 2)
        .select("tag", "normalized", "variant", "visit_rows", "spend_rows")
    )


def top_visitors(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` visitors with the most visits, with share, active days and sources."""
    sessions = read_sessions(spark, tables_dir)
    all_rows = sessions.agg(F.count(F.lit(1))).scalar()
    per_visitor = (
        sessions.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct(calendar_date("visit_date")).alias("active_days"),
            F.count_distinct("source").alias("sources"),
        )
    )
    order = [F.col("visits").desc(), F.col("visitor_id").asc()]
    top = per_visitor.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "visitor_id",
        "visits",
        percent("visits", all_rows).alias("share_percent"),
        "active_days",
        "sources",
    )


def _latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = attribute_all_leads(read_sessions(spark, tables_dir), read_leads(spark, tables_dir))
    return rows.filter(F.col("lead_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        "utm_source", seconds_between("visit_date", "created_at").alias("latency")
    )


def lead_latency_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact click-to-lead seconds per source: count, min, lower median, max."""
    return latency_summary(_latencies(spark, tables_dir))


def latency_summary(latencies: DataFrame) -> DataFrame:
    """Count, min, lower median and max of ``latency`` (seconds) per ``utm_source``.

    Leads are counted per source and second, then per hour.  The hours' running counts
    tell in which hour the median lies, and only that hour's seconds are put in order.
    So no task keeps or sorts all latencies of a source.
    """
    checkpoint_dir(latencies.sparkSession)
    counts = latencies.groupBy("utm_source", "latency").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("hour", F.floor(F.col("latency") / 3600)).checkpoint()
    source = Window.partitionBy("utm_source")
    middle = (
        counts.groupBy("utm_source", "hour")
        .agg(F.sum("n").alias("n"), F.min("latency").alias("least"), F.max("latency").alias("most"))
        .select(
            "utm_source",
            "hour",
            "n",
            (F.sum("n").over(source.orderBy("hour")) - F.col("n")).alias("before"),
            F.sum("n").over(source).alias("leads"),
            F.min("least").over(source).alias("min_seconds"),
            F.max("most").over(source).alias("max_seconds"),
        )
        .where("2 * before < leads AND 2 * (before + n) >= leads")
        .drop("n")
    )
    seconds = counts.withColumnsRenamed({"utm_source": "s", "hour": "h"})
    in_middle = middle.join(seconds, F.col("utm_source").eqNullSafe(F.col("s")) & (F.col("hour") == F.col("h")))
    at_or_below = F.col("before") + F.sum("n").over(source.orderBy("latency"))
    return (
        in_middle.withColumn("at_or_below", at_or_below)
        .where("2 * at_or_below >= leads")
        .groupBy("utm_source", "leads", "min_seconds", "max_seconds")
        .agg(F.min("latency").alias("median_seconds"))
        .select("utm_source", "leads", "min_seconds", "median_seconds", "max_seconds")
    )


def approx_lead_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of click-to-lead seconds per source (rank error <= 1e-4 n)."""
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], 10000)
    grouped = _latencies(spark, tables_dir).groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("leads"), q.alias("q")
    )
    return grouped.select(
        "utm_source",
        "leads",
        F.col("q")[0].alias("p50_seconds"),
        F.col("q")[1].alias("p90_seconds"),
        F.col("q")[2].alias("p99_seconds"),
    )


def weekly_cohort_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead conversion within 7 and 28 days of visitors grouped by week of first visit."""
    first = (
        read_sessions(spark, tables_dir)
        .filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id")
        .agg(F.min("visit_date").alias("first_visit"))
    )
    leads = read_leads(spark, tables_dir).filter(
        F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()
    ).select(F.col("visitor_id").alias("l_visitor"), "created_at")
    joined = first.join(
        leads,
        (first["visitor_id"] == leads["l_visitor"]) & (leads["created_at"] >= first["first_visit"]),
        "left",
    )
    per_visitor = joined.groupBy("visitor_id", "first_visit").agg(F.min("created_at").alias("first_lead"))
    flagged = per_visitor.select(
        week_start("first_visit").alias("cohort_week"),
        (F.col("first_lead") < F.col("first_visit") + F.expr("INTERVAL 7 DAYS")).alias("in7"),
        (F.col("first_lead") < F.col("first_visit") + F.expr("INTERVAL 28 DAYS")).alias("in28"),
    )
    cohorts = flagged.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("in7"), 1)).alias("leads_7d"),
        F.count(F.when(F.col("in28"), 1)).alias("leads_28d"),
    )
    return cohorts.withColumns(
        {"rate_7d": percent("leads_7d", "visitors"), "rate_28d": percent("leads_28d", "visitors")}
    )


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, first-time versus returning visitors and their visits.

    Visits are first reduced to one row per (visitor, day); the first day of
    a visitor is a window over those rows, a few dozen per visitor at most.
    """
    per_day = (
        read_sessions(spark, tables_dir)
        .filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id", calendar_date("visit_date").alias("visit_day"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    labelled = per_day.withColumn(
        "is_new", F.col("visit_day") == F.min("visit_day").over(Window.partitionBy("visitor_id"))
    )
    return labelled.groupBy("visit_day").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("new_visitors"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning_visitors"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("visits"))), F.lit(0)).alias("new_visits"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("visits"))), F.lit(0)).alias("returning_visits"),
    )


def source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors arriving through each pair of sources.

    Visitors are grouped by their set of sources first and counted per set;
    pairs are then expanded once per distinct set, not once per visitor, so
    no step emits pairs in proportion to visitors or visits.
    """
    per_visitor = (
        read_sessions(spark, tables_dir)
        .filter(F.col("visitor_id").isNotNull() & F.col("source").isNotNull())
        .groupBy("visitor_id")
        .agg(F.array_sort(F.collect_set("source")).alias("sources"))
        .filter(F.size("sources") >= 2)
    )
    per_set = per_visitor.groupBy("sources").agg(F.count(F.lit(1)).alias("visitors"))
    pairs = per_set.select(
        "visitors",
        F.explode(
            F.flatten(
                F.transform(
                    "sources",
                    lambda a, i: F.transform(
                        F.slice("sources", i + 2, F.size("sources")),
                        lambda b: F.struct(a.alias("source_a"), b.alias("source_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.source_a").alias("source_a"), F.col("p.source_b").alias("source_b")).agg(
        F.sum("visitors").alias("shared_visitors")
    )


def week_over_week_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly visits per channel against the week before, with percent change."""
    weekly = (
        read_sessions(spark, tables_dir)
        .filter(F.col("visit_date").isNotNull())
        .groupBy(
            week_start("visit_date").alias("week_start"),
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
        )
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    week_before = (
        Window.partitionBy("utm_source", "utm_medium").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    )
    prev_visits = F.coalesce(F.sum("visits").over(week_before), F.lit(0))
    return weekly.withColumn("prev_visits", prev_visits).select(
        "week_start",
        "utm_source",
        "utm_medium",
        "visits",
        "prev_visits",
        percent(F.col("visits") - F.col("prev_visits"), "prev_visits").alias("change_percent"),
    )


def top_campaigns_per_week(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` UTM triples with the most attributed revenue in each ISO week."""
    attributed = attribute_one_lead(read_sessions(spark, tables_dir), read_leads(spark, tables_dir))
    weekly = (
        attributed.filter(F.col("visit_date").isNotNull())
        .groupBy(week_start("visit_date").alias("week_start"), *UTM)
        .agg(F.sum("amount").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    order = Window.partitionBy("week_start").orderBy(
        F.col("revenue").desc(), *[F.col(c).asc_nulls_last() for c in UTM]
    )
    ranked = weekly.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("week_start", "rank", *UTM, "revenue")


def revenue_by_lead_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed leads and revenue booked on the lead's creation day."""
    attributed = attribute_one_lead(read_sessions(spark, tables_dir), read_leads(spark, tables_dir))
    return (
        attributed.filter(F.col("lead_id").isNotNull())
        .groupBy(calendar_date("created_at").alias("lead_date"), *UTM)
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count(F.when(sale_or_won(), 1)).alias("purchases"),
            F.sum("amount").alias("revenue"),
        )
    )


def lead_outcome_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing reasons and statuses of attributed leads per last-paid source."""
    rows = attribute_all_leads(read_sessions(spark, tables_dir), read_leads(spark, tables_dir))
    return (
        rows.filter(F.col("lead_id").isNotNull())
        .groupBy("utm_source", "closing_reason", "status_id")
        .agg(F.count(F.lit(1)).alias("leads"), F.sum("amount").alias("amount"))
    )


def bot_filtered_daily_traffic(
    spark: SparkSession, tables_dir: str, max_daily_visits: int = MAX_DAILY_VISITS
) -> DataFrame:
    """Daily traffic per channel without visitors of crawler-like daily visit counts.

    The visits are read once and counted per visitor, day and channel; visitors
    are judged and dropped in that table, in which a crawler is a few rows a day.
    """
    counts = (
        read_sessions(spark, tables_dir)
        .groupBy(
            "visitor_id",
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            calendar_date("visit_date").alias("visit_date"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dated = F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()
    visitor = Window.partitionBy("visitor_id")
    judged = counts.withColumn(
        "in_day", F.when(dated, F.sum("n").over(Window.partitionBy("visitor_id", "visit_date"))).otherwise(0)
    ).select(
        "*",
        (F.max("in_day").over(visitor) > max_daily_visits).alias("crawler"),
        F.row_number().over(visitor.orderBy("visit_date", "utm_source", "utm_medium")).alias("i"),
    )
    human = ~F.col("crawler")
    daily = judged.groupBy("utm_source", "utm_medium", "visit_date").agg(
        F.count(F.when(human, F.col("visitor_id"))).alias("unique_visitors"),
        F.coalesce(F.sum(F.when(human, F.col("n"))), F.lit(0)).alias("total_visits"),
        F.count(F.when(F.col("crawler") & (F.col("i") == 1), 1)).alias("first_rows"),
    )
    everything = Window.partitionBy(F.lit(0))
    return (
        daily.withColumn("crawlers", F.sum("first_rows").over(everything))
        .filter(F.col("total_visits") > 0)
        .drop("first_rows")
    )


def spend_anomaly_days(spark: SparkSession, tables_dir: str, z: float = 3.0, min_days: int = 7) -> DataFrame:
    """Days whose spend is more than ``z`` standard deviations from the campaign's mean."""
    daily = (
        tag_platforms(read_ads(spark, tables_dir))
        .groupBy("ad_platform", *UTM, F.col("campaign_date").alias("spend_date"))
        .agg(F.sum("daily_spent").alias("day_spend"))
    )
    series = Window.partitionBy("ad_platform", *UTM)
    stats = daily.withColumns(
        {
            "mean_spend": F.avg("day_spend").over(series),
            "sd": F.stddev_pop("day_spend").over(series),
            "days": F.count(F.lit(1)).over(series),
        }
    )
    flagged = stats.filter(
        (F.col("days") >= min_days)
        & (F.col("sd") > 0)
        & (F.abs(F.col("day_spend") - F.col("mean_spend")) > F.lit(z) * F.col("sd"))
    )
    return flagged.select(
        "ad_platform",
        *UTM,
        "spend_date",
        "day_spend",
        "mean_spend",
        ((F.col("day_spend") - F.col("mean_spend")) / F.col("sd")).alias("z_score"),
    )


def approx_daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct visitors per day and channel (HyperLogLog++, 1% standard error)."""
    return (
        read_sessions(spark, tables_dir)
        .groupBy(
            calendar_date("visit_date").alias("visit_date"),
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
        )
        .agg(
            F.approx_count_distinct("visitor_id", 0.01).alias("approx_unique_visitors"),
            F.count(F.lit(1)).alias("total_visits"),
        )
    )


def approx_campaign_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct visitors per UTM triple with the triple's exact total spend."""
    visitors = (
        read_sessions(spark, tables_dir)
        .groupBy(
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
        )
        .agg(F.approx_count_distinct("visitor_id", 0.01).alias("approx_unique_visitors"))
    )
    spend = (
        tag_platforms(read_ads(spark, tables_dir))
        .groupBy(*[F.col(c).alias("s_" + c) for c in UTM])
        .agg(F.sum("daily_spent").alias("total_cost"))
    )
    cond = visitors["utm_source"].eqNullSafe(spend["s_utm_source"])
    cond = cond & visitors["utm_medium"].eqNullSafe(spend["s_utm_medium"])
    cond = cond & visitors["utm_campaign"].eqNullSafe(spend["s_utm_campaign"])
    return visitors.join(spend, cond, "left").select(*UTM, "approx_unique_visitors", "total_cost")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, distinct values, blank or padded strings and repeated rows per column.

    Each column's values are counted first, next to the scan, so the sums per
    column see only distinct values.  Whole rows are grouped once, for the repeats.
    White space is what Unicode calls so, as for the tag variants.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    counted = df.select(F.explode(values).alias("v")).groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    blank = F.col("column_name").isin(strings) & F.col("value").rlike(r"(?U)^$|^\s|\s$")
    # Every column has a row here, also in an empty table.
    columns = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], counted.schema)
    per_column = counted.unionByName(columns).groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_or_padded"),
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
    return per_column.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        (F.col("row_count") - distinct_rows).alias("repeat_rows"),
        "blank_or_padded",
    )


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column profile of the four raw tables."""
    ads = read_ads(spark, tables_dir)
    parts = [
        profile_table(read_sessions(spark, tables_dir), "sessions"),
        profile_table(read_leads(spark, tables_dir), "leads"),
        profile_table(ads["vk"], "vk_ads"),
        profile_table(ads["yandex"], "ya_ads"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pick_sql(rule: str) -> str:
    return f"""
(SELECT visitor_id, visit_date, source, medium, campaign FROM (
   SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date DESC NULLS FIRST,
          source NULLS LAST, medium NULLS LAST, campaign NULLS LAST) AS rn
   FROM sessions WHERE visitor_id IS NOT NULL AND {rule}) WHERE rn = 1)
"""


PAID_RULE_DISAGREEMENT_SQL = f"""
SELECT coalesce(a.visitor_id, b.visitor_id), a.visit_date, a.source, a.medium,
       b.visit_date, b.source, b.medium
FROM {_pick_sql(S.PAID)} a FULL OUTER JOIN {_pick_sql(S.NOT_ORGANIC)} b ON a.visitor_id = b.visitor_id
WHERE a.visitor_id IS NULL OR b.visitor_id IS NULL
   OR a.visit_date IS DISTINCT FROM b.visit_date OR a.source IS DISTINCT FROM b.source
   OR a.medium IS DISTINCT FROM b.medium OR a.campaign IS DISTINCT FROM b.campaign
"""

TOP_VISITORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY visits DESC, visitor_id) AS INTEGER), visitor_id, visits,
       {S.pct("visits", "(SELECT count(*) FROM sessions)")}, active_days, sources
FROM (SELECT visitor_id, count(*) AS visits, count(DISTINCT CAST(visit_date AS DATE)) AS active_days,
             count(DISTINCT source) AS sources
      FROM sessions WHERE visitor_id IS NOT NULL GROUP BY 1
      ORDER BY visits DESC, visitor_id LIMIT 20)
"""

_LATENCY_SQL = f"""
(SELECT utm_source, CAST((epoch_us(created_at) - epoch_us(visit_date)) // 1000000 AS BIGINT) AS latency
 FROM (SELECT p.utm_source, p.visit_date, l.created_at
       FROM ({S.last_visit(S.PAID)}) p
       JOIN leads l ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at))
"""

LEAD_LATENCY_BY_SOURCE_SQL = f"""
SELECT utm_source, count(*), min(latency),
       min(CASE WHEN r >= (n + 1) // 2 THEN latency END), max(latency)
FROM (SELECT *, row_number() OVER (PARTITION BY utm_source ORDER BY latency) AS r,
             count(*) OVER (PARTITION BY utm_source) AS n FROM {_LATENCY_SQL})
GROUP BY 1
"""

WEEKLY_COHORT_CONVERSION_SQL = f"""
SELECT cohort_week, count(*) AS visitors, count(CASE WHEN l7 THEN 1 END), count(CASE WHEN l28 THEN 1 END),
       {S.pct("count(CASE WHEN l7 THEN 1 END)", "count(*)")}, {S.pct("count(CASE WHEN l28 THEN 1 END)", "count(*)")}
FROM (
  SELECT CAST(date_trunc('week', CAST(f.first_visit AS DATE)) AS DATE) AS cohort_week,
         coalesce(bool_or(l.created_at < f.first_visit + INTERVAL 7 DAY), false) AS l7,
         coalesce(bool_or(l.created_at < f.first_visit + INTERVAL 28 DAY), false) AS l28
  FROM (SELECT visitor_id, min(visit_date) AS first_visit FROM sessions
        WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1) f
  LEFT JOIN leads l ON l.visitor_id = f.visitor_id AND l.created_at >= f.first_visit
  GROUP BY f.visitor_id, f.first_visit)
GROUP BY 1
"""

NEW_VS_RETURNING_DAILY_SQL = """
SELECT d, count(CASE WHEN d = f THEN 1 END), count(CASE WHEN d > f THEN 1 END),
       CAST(coalesce(sum(CASE WHEN d = f THEN n END), 0) AS BIGINT),
       CAST(coalesce(sum(CASE WHEN d > f THEN n END), 0) AS BIGINT)
FROM (SELECT visitor_id, CAST(visit_date AS DATE) AS d, count(*) AS n,
             min(CAST(visit_date AS DATE)) OVER (PARTITION BY visitor_id) AS f
      FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
"""

SOURCE_OVERLAP_SQL = """
SELECT a.source, b.source, count(DISTINCT a.visitor_id)
FROM (SELECT DISTINCT visitor_id, source FROM sessions WHERE visitor_id IS NOT NULL AND source IS NOT NULL) a
JOIN (SELECT DISTINCT visitor_id, source FROM sessions WHERE visitor_id IS NOT NULL AND source IS NOT NULL) b
  ON a.visitor_id = b.visitor_id AND a.source < b.source
GROUP BY 1, 2
"""

WEEK_OVER_WEEK_TRAFFIC_SQL = f"""
WITH w AS (SELECT CAST(date_trunc('week', CAST(visit_date AS DATE)) AS DATE) AS ws, source, medium,
                  count(*) AS visits FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT w.ws, w.source, w.medium, w.visits, coalesce(p.visits, 0),
       {S.pct("w.visits - coalesce(p.visits, 0)", "coalesce(p.visits, 0)")}
FROM w LEFT JOIN w p ON p.ws = CAST(w.ws - INTERVAL 7 DAY AS DATE)
  AND p.source IS NOT DISTINCT FROM w.source AND p.medium IS NOT DISTINCT FROM w.medium
"""

TOP_CAMPAIGNS_PER_WEEK_SQL = f"""
SELECT ws, CAST(rk AS INTEGER), utm_source, utm_medium, utm_campaign, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY revenue DESC, utm_source NULLS LAST,
                               utm_medium NULLS LAST, utm_campaign NULLS LAST) AS rk
  FROM (SELECT CAST(date_trunc('week', CAST(visit_date AS DATE)) AS DATE) AS ws,
               utm_source, utm_medium, utm_campaign, CAST(sum(amount) AS BIGINT) AS revenue
        FROM ({S.one_lead(S.PAID)}) WHERE visit_date IS NOT NULL GROUP BY 1, 2, 3, 4)
  WHERE revenue > 0)
WHERE rk <= 3
"""

REVENUE_BY_LEAD_DATE_SQL = f"""
SELECT CAST(created_at AS DATE), utm_source, utm_medium, utm_campaign, count(*),
       count(CASE WHEN {S.SALE_OR_WON} THEN 1 END), CAST(sum(amount) AS BIGINT)
FROM ({S.one_lead(S.PAID)}) WHERE lead_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""

LEAD_OUTCOME_BY_SOURCE_SQL = f"""
SELECT p.utm_source, l.closing_reason, l.status_id, count(*), CAST(sum(l.amount) AS BIGINT)
FROM ({S.last_visit(S.PAID)}) p JOIN leads l ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at
GROUP BY 1, 2, 3
"""

BOT_FILTERED_DAILY_TRAFFIC_SQL = """
WITH c AS (SELECT DISTINCT visitor_id FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
           GROUP BY visitor_id, CAST(visit_date AS DATE) HAVING count(*) > 50)
SELECT source, medium, CAST(visit_date AS DATE), count(DISTINCT visitor_id), count(*),
       (SELECT count(*) FROM c)
FROM sessions s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.visitor_id = s.visitor_id)
GROUP BY 1, 2, 3
"""

SPEND_ANOMALY_DAYS_SQL = f"""
SELECT ad_platform, utm_source, utm_medium, utm_campaign, spend_date, day_spend, m, (day_spend - m) / sd
FROM (
  SELECT *, avg(day_spend) OVER w AS m, stddev_pop(day_spend) OVER w AS sd, count(*) OVER w AS n
  FROM (SELECT ad_platform, utm_source, utm_medium, utm_campaign, campaign_date AS spend_date,
               CAST(sum(daily_spent) AS BIGINT) AS day_spend FROM {S.ALL_SPEND} GROUP BY ALL)
  WINDOW w AS (PARTITION BY ad_platform, utm_source, utm_medium, utm_campaign))
WHERE n >= 7 AND sd > 0 AND abs(day_spend - m) > 3 * sd
"""

UTM_TAG_VARIANTS_SQL = """
WITH v AS (
  SELECT tag, variant, sum(vr) AS visit_rows, sum(sr) AS spend_rows FROM (
    SELECT 'source' AS tag, source AS variant, 1 AS vr, 0 AS sr FROM sessions
    UNION ALL SELECT 'medium', medium, 1, 0 FROM sessions
    UNION ALL SELECT 'campaign', campaign, 1, 0 FROM sessions
    UNION ALL SELECT 'source', utm_source, 0, 1 FROM vk_ads
    UNION ALL SELECT 'medium', utm_medium, 0, 1 FROM vk_ads
    UNION ALL SELECT 'campaign', utm_campaign, 0, 1 FROM vk_ads
    UNION ALL SELECT 'source', utm_source, 0, 1 FROM ya_ads
    UNION ALL SELECT 'medium', utm_medium, 0, 1 FROM ya_ads
    UNION ALL SELECT 'campaign', utm_campaign, 0, 1 FROM ya_ads)
  WHERE variant IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, lower(regexp_replace(variant, '^\\s+|\\s+$', '', 'g')) AS normalized FROM v)
SELECT tag, normalized, variant, CAST(visit_rows AS BIGINT), CAST(spend_rows AS BIGINT) FROM n
WHERE (tag, normalized) IN (SELECT tag, normalized FROM n GROUP BY 1, 2 HAVING count(*) >= 2)
"""

_PROFILED = {
    "sessions": (["visitor_id", "visit_date", "source", "medium", "campaign", "content"],
                 {"visitor_id", "source", "medium", "campaign", "content"}),
    "leads": (["visitor_id", "lead_id", "created_at", "amount", "closing_reason", "status_id"],
              {"visitor_id", "lead_id", "closing_reason"}),
    "vk_ads": (["campaign_date", "utm_source", "utm_medium", "utm_campaign", "daily_spent"],
               {"utm_source", "utm_medium", "utm_campaign"}),
    "ya_ads": (["campaign_date", "utm_source", "utm_medium", "utm_campaign", "daily_spent"],
               {"utm_source", "utm_medium", "utm_campaign"}),
}


def _profile_sql(table: str, columns: list[str], strings: set[str]) -> str:
    parts = []
    for c in columns:
        blank = (
            f"count(CASE WHEN {c} = '' OR regexp_matches({c}, '^[\\s\\v\\x85\\pZ]|[\\s\\v\\x85\\pZ]$') THEN 1 END)" if c in strings else "0"
        )
        parts.append(
            f"SELECT '{table}', '{c}', count(*), count(*) - count({c}), count(DISTINCT {c}), "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})), CAST({blank} AS BIGINT) "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, cols, strings) for t, (cols, strings) in _PROFILED.items()
)
