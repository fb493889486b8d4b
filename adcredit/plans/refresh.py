"""Incremental refresh of the stored daily campaign table.

New visits, leads and spend lines arrive in increments.  A new paid visit
can move a visitor's credit to another day and UTM triple, and a new lead can
add to an old day, so only the visitors an increment touches are attributed
again, and their old contribution is taken out of the daily table while the
new one is put in.

State kept under ``store`` (all Parquet):

* ``touches/inc=N/bucket=B`` - the attribution row (last paid visit and its
  earliest qualifying lead) of every visitor increment N touched.  A
  visitor's current row is the one with the largest N.
* ``visitors/inc=N/bucket=B`` - the current row of every visitor after
  increment N, written every few increments; older touches are not read again.
* ``leads/inc=N/bucket=B`` - the lead rows of increment N (non-NULL visitor).
* ``clicks/inc=N`` and ``replaced/inc=N`` - each visitor's newest paid visit
  in increment N, and the attribution rows that increment N takes the place of.
  Several steps of the increment read them; later increments don't.
* ``daily/inc=N`` - the days that increment N changed, whole, kept as additive
  counters (visit rows, visitors, leads, purchases, revenue and its count of
  known amounts, spend and its number of lines), so that a delta can be
  added or subtracted exactly and NULL measures still come out NULL.  A day
  is current where N is largest; keys that lost all support have zeros there.
* ``days/inc=N`` - all current days after increment N, written every few
  increments; older changed days are not read again.
* ``commits/inc=N`` - written last; increment N counts only once it exists.

Every step of increment N writes its own folders and reads only folders of
earlier increments (or ones it wrote itself in this attempt), so rerunning
an increment that stopped half-way gives the same result, and increments
already committed are skipped.  Buckets are ``pmod(xxhash64(visitor_id), n)``
and let Spark prune the touch log and lead store to the buckets in play.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date, day_key
from adcredit.functions.ordering import latest_visit_key, pick_first
from adcredit.functions.rules import is_paid, sale_or_won
from adcredit.operators.attribution import (
    ATTRIBUTION_COLUMNS,
    LEAD_COLUMNS,
    VISIT_COLUMNS,
    join_later_leads,
    keep_earliest_lead,
)
from adcredit.operators.funnel import FUNNEL_MEASURES
from adcredit.operators.spend import UTM, tag_platforms
from adcredit.operators.state import bucket_of
from adcredit.sources.sinks import read_if_present, write_table

DAILY_KEY = ["day", *UTM]

COUNTERS = [
    "visit_rows",
    "visitors",
    "leads",
    "purchases",
    "revenue_sum",
    "revenue_known",
    "spend_sum",
    "spend_lines",
]

DEFAULT_BUCKETS = 64
COMPACT_EVERY = 8


def last_committed(spark: SparkSession, store: str) -> int:
    """Number of the last committed increment (0 when nothing is stored yet)."""
    commits = read_if_present(spark, f"{store}/commits")
    if commits is None:
        return 0
    top = commits.agg(F.max("inc")).first()[0]
    return int(top or 0)


def _contributions(touches: DataFrame, sign: int) -> DataFrame:
    """Counters one attribution row per visitor adds to its (day, UTM) key."""
    s = F.lit(sign).cast("long")

    def one_if(cond: Column) -> Column:
        return F.when(cond, s).otherwise(F.lit(0).cast("long"))

    return touches.select(
        calendar_date("visit_date").alias("day"),
        *UTM,
        s.alias("visit_rows"),
        one_if(F.col("visitor_id").isNotNull()).alias("visitors"),
        one_if(F.col("lead_id").isNotNull()).alias("leads"),
        one_if(sale_or_won()).alias("purchases"),
        (s * F.coalesce(F.col("amount"), F.lit(0))).alias("revenue_sum"),
        one_if(F.col("amount").isNotNull()).alias("revenue_known"),
        F.lit(0).cast("long").alias("spend_sum"),
        F.lit(0).cast("long").alias("spend_lines"),
    )


def _spend_contributions(ads: dict[str, DataFrame]) -> DataFrame:
    zero = F.lit(0).cast("long")
    return tag_platforms(ads).select(
        calendar_date("campaign_date").alias("day"),
        *UTM,
        *[zero.alias(c) for c in COUNTERS[:6]],
        F.col("daily_spent").cast("long").alias("spend_sum"),
        F.lit(1).cast("long").alias("spend_lines"),
    )


def _sum_counters(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAILY_KEY).agg(*[F.sum(c).alias(c) for c in COUNTERS])


def _current_days(spark: SparkSession, store: str, upto: int, done: int) -> DataFrame | None:
    """The supported rows of the daily table after increment ``upto``; None before the first.

    Starts from the last full set of days that increments up to ``done`` have stored.
    """
    log = read_if_present(spark, f"{store}/daily") if upto else None
    if log is None:
        return None
    full = read_if_present(spark, f"{store}/days")
    start = full.where(F.col("inc") <= done).agg(F.max("inc")).first()[0] if full is not None else None
    log = log.where(F.col("inc").between((start or 0) + 1, upto))
    if start:
        log = log.unionByName(full.where(F.col("inc") == start))
    newest = log.groupBy(F.col("day").alias("_day")).agg(F.max("inc").alias("_inc"))
    current = log.join(newest, F.col("day").eqNullSafe(F.col("_day")) & (F.col("inc") == F.col("_inc")), "left_semi")
    return current.where("visit_rows > 0 OR spend_lines > 0").select(*DAILY_KEY, *COUNTERS)


def _same_visitor(left: DataFrame, right: DataFrame) -> Column:
    return left["visitor_id"].eqNullSafe(right["visitor_id"])


def _touch_log(spark: SparkSession, store: str, before: int, compact_every: int) -> DataFrame | None:
    """Attribution rows up to increment ``before - 1``, each visitor's current one among them."""
    log = read_if_present(spark, f"{store}/touches")
    if log is None:
        return None
    compacted = (before - 1) // compact_every * compact_every
    log = log.where(F.col("inc").between(compacted + 1, before - 1))
    if compacted:
        log = log.unionByName(spark.read.parquet(f"{store}/visitors").where(F.col("inc") == compacted))
    return log


def _newest(log: DataFrame) -> DataFrame:
    """Each visitor's row of the last increment in the log."""
    rest = [c for c in ATTRIBUTION_COLUMNS if c != "visitor_id"]
    latest = log.groupBy("visitor_id").agg(F.max(F.struct("inc", *rest)).alias("t"))
    return latest.select("visitor_id", *[F.col("t")[c].alias(c) for c in rest])


def _latest_touches(log: DataFrame | None, visitors: DataFrame, buckets: list[int]) -> DataFrame | None:
    """Current attribution rows of ``visitors``, who are all in ``buckets``."""
    if log is None:
        return None
    theirs = log.where(F.col("bucket").isin(buckets))
    return _newest(theirs.join(visitors, _same_visitor(theirs, visitors), "left_semi"))


def _write_by_bucket(rows: DataFrame, path: str, buckets: int) -> None:
    (
        rows.withColumn("bucket", bucket_of(["visitor_id"], buckets))
        .repartition("bucket")
        .write.mode("overwrite")
        .partitionBy("bucket")
        .parquet(path)
    )


def refresh_increment(
    spark: SparkSession,
    store: str,
    inc: int,
    sessions: DataFrame,
    leads: DataFrame,
    ads: dict[str, DataFrame],
    buckets: int = DEFAULT_BUCKETS,
    compact_every: int = COMPACT_EVERY,
) -> bool:
    """Apply increment ``inc`` (1, 2, ...) to the stored daily table.

    Returns False when the increment was committed before (nothing to do).
    Increments must come in order; one that stopped half-way is redone.  A
    store keeps the ``buckets`` and ``compact_every`` it was begun with.
    """
    done = last_committed(spark, store)
    if inc <= done:
        return False
    if inc != done + 1:
        raise ValueError(f"increment {inc} cannot follow committed increment {done}")

    # 1. Store the increment's leads; the lead store now holds increments 1..inc.
    new_leads = leads.filter(F.col("visitor_id").isNotNull()).select("visitor_id", *LEAD_COLUMNS)
    _write_by_bucket(new_leads, f"{store}/leads/inc={inc}", buckets)
    stored_leads = spark.read.parquet(f"{store}/leads").filter(F.col("inc") <= inc)

    # 2. Visitors the increment touches: new paid visits (a NULL visitor_id is
    #    one visitor) and new leads.  Both are read back from the store, so the
    #    increment's own rows are read and reduced once.
    paid = sessions.filter(is_paid("medium"))
    newest_paid = write_table(
        pick_first(paid, ["visitor_id"], latest_visit_key(), ["visit_date", "source", "medium", "campaign"]).select(
            "visitor_id",
            "visit_date",
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
        ),
        f"{store}/clicks/inc={inc}",
    )
    lead_authors = stored_leads.filter(F.col("inc") == inc).select("visitor_id").distinct()
    touched = newest_paid.select("visitor_id").unionByName(lead_authors)
    in_play = [r.bucket for r in touched.select(bucket_of(["visitor_id"], buckets).alias("bucket")).distinct().collect()]

    # 3. Their last paid visit: the later of the stored one and the new ones.
    log = _touch_log(spark, store, inc, compact_every)
    replaced = _latest_touches(log, touched, in_play)
    candidates = newest_paid
    if replaced is not None:
        replaced = write_table(replaced, f"{store}/replaced/inc={inc}")
        candidates = candidates.unionByName(replaced.select(*VISIT_COLUMNS))
    visits = pick_first(
        candidates,
        ["visitor_id"],
        latest_visit_key("visit_date", "utm_source", "utm_medium", "utm_campaign"),
        VISIT_COLUMNS[1:],
    )

    # 4. Attach the earliest qualifying lead among all stored leads of these visitors.
    their_leads = stored_leads.filter(F.col("bucket").isin(in_play)).join(touched, "visitor_id", "left_semi")
    attributed = keep_earliest_lead(join_later_leads(visits, their_leads.select("visitor_id", *LEAD_COLUMNS)))
    _write_by_bucket(attributed, f"{store}/touches/inc={inc}", buckets)

    # 5. Delta of the daily counters: new rows in, replaced rows out, new spend in.
    #    It is stored with the increment, as both the days and their sums are read from it.
    now = spark.read.parquet(f"{store}/touches/inc={inc}")
    changes = _contributions(now.select(*ATTRIBUTION_COLUMNS), 1).unionByName(_spend_contributions(ads))
    if replaced is not None:
        changes = changes.unionByName(_contributions(replaced, -1))
    delta = write_table(_sum_counters(changes), f"{store}/deltas/inc={inc}")
    rows = delta
    previous = _current_days(spark, store, done, done)
    if previous is not None:
        days = delta.select(F.col("day").alias("_day")).distinct()
        rows = delta.unionByName(previous.join(days, F.col("day").eqNullSafe(F.col("_day")), "left_semi"))
    _sum_counters(rows).write.mode("overwrite").parquet(f"{store}/daily/inc={inc}")

    # 6. Now and then, one current row per visitor and each day's current rows take the place of their logs.
    if inc % compact_every == 0:
        _current_days(spark, store, inc, done).write.mode("overwrite").parquet(f"{store}/days/inc={inc}")
        everyone = now.withColumn("inc", F.lit(inc))
        _write_by_bucket(_newest(everyone if log is None else log.unionByName(everyone)), f"{store}/visitors/inc={inc}", buckets)

    # 7. Commit.
    spark.createDataFrame([(inc,)], "committed int").write.mode("overwrite").parquet(f"{store}/commits/inc={inc}")
    return True


def refresh_all(
    spark: SparkSession,
    store: str,
    increments: Iterable[tuple[DataFrame, DataFrame, dict[str, DataFrame]]],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Apply (sessions, leads, ads) increments numbered 1, 2, ... and return the table."""
    for inc, (sessions, leads, ads) in enumerate(increments, start=1):
        refresh_increment(spark, store, inc, sessions, leads, ads, buckets)
    return stored_daily(spark, store)


def stored_daily(spark: SparkSession, store: str) -> DataFrame:
    """The daily campaign table as of the last committed increment."""
    done = last_committed(spark, store)
    if done == 0:
        raise ValueError(f"no increment committed under {store}")
    counters = _current_days(spark, store, done, done)
    visited = F.col("visit_rows") > 0
    return counters.select(
        *UTM,
        day_key("day").alias("visit_date"),
        F.when(visited, F.col("visitors")).alias("visitors_count"),
        F.when(F.col("spend_lines") > 0, F.col("spend_sum")).alias("total_cost"),
        F.when(visited, F.col("leads")).alias("leads_count"),
        F.when(visited, F.col("purchases")).alias("purchases_count"),
        F.when(F.col("revenue_known") > 0, F.col("revenue_sum")).alias("revenue"),
    ).select(*UTM, "visit_date", *FUNNEL_MEASURES)
