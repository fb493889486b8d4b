"""Streaming jobs: appends, running totals, upserts and live attribution.

Each job runs its streams with an available-now trigger (process everything
that has landed, then stop), so it can be scheduled like a batch job and
still keeps exactly-once progress across runs and restarts.  Outputs and
checkpoints are kept per input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.functions.dates import epoch_micros
from adcredit.functions.ordering import asc_nulls_last, earliest_lead_key
from adcredit.functions.rules import is_paid
from adcredit.operators.state import DEFAULT_BUCKETS, bucket_of, merge_latest, merge_state, read_state
from adcredit.plans import sqltext as S
from adcredit.plans.ingest import SESSION_COLUMNS, split_usable_visits
from adcredit.plans.leads import LEAD_FIELDS, source_scope
from adcredit.plans.multitouch import VISIT_JOURNEYS_SQL
from adcredit.sources.sinks import output_path, stream_checkpoint
from adcredit.sources.tables import ORDER_COLUMNS
from adcredit.streaming.sources import run_to_end, state_on_disk, stream_ads, stream_leads, stream_sessions

UTM = ["utm_source", "utm_medium", "utm_campaign"]

# Lateness a live traffic count waits for before a day's count is final.
LATE_ROWS_WINDOW = "7 days"

# A visit exactly 30 minutes after the one before still belongs to its journey.
JOURNEY_GAP = "30 minutes 1 microsecond"
JOURNEY_COLUMNS = ["visitor_id", "journey_start", "journey_end", "visits", "first_source", "first_medium", "paid_visits"]


def _places(spark: SparkSession, name: str, tables_dir: str) -> tuple[str, str]:
    scope = f"{name}/src={source_scope(tables_dir)}"
    return output_path(spark, scope), stream_checkpoint(spark, scope)


def sessions_stream_append(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append visit rows to the day-partitioned visits table, exactly once.

    Usable rows go through Spark's Parquet file sink, whose commit log makes
    every batch land exactly once across restarts; rows without visitor or
    time go to a quarantine sink with the rule they failed.
    """
    out, cp = _places(spark, "sessions_stream", tables_dir)
    usable, quarantined = split_usable_visits(
        stream_sessions(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    )
    table_q = (
        usable.writeStream.format("parquet")
        .partitionBy("visit_day")
        .option("checkpointLocation", cp + "/table")
        .trigger(availableNow=True)
        .start(out + "/table")
    )
    quarantine_q = (
        quarantined.writeStream.format("parquet")
        .option("checkpointLocation", cp + "/quarantine")
        .trigger(availableNow=True)
        .start(out + "/quarantine")
    )
    run_to_end(table_q)
    run_to_end(quarantine_q)
    stored = spark.read.parquet(out + "/table")
    return stored.select(*SESSION_COLUMNS, F.col("visit_day").cast("date").alias("visit_day"))


def stream_daily_traffic(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live visits per day, source and medium, accepting rows up to seven days late.

    A one-day event-time window with a seven-day watermark keeps only open
    days in state.  Each batch emits the updated counts, which replace the
    stored counts of their keys, so a re-delivered batch changes nothing.
    """
    out, cp = _places(spark, "stream_daily_traffic", tables_dir)
    visits = stream_sessions(spark, tables_dir, max_files_per_trigger=max_files_per_trigger).filter(
        F.col("visit_date").isNotNull()
    )
    # Event time must be an instant: read the wall-clock time as UTC, so day
    # windows start at local midnight whatever the session time zone is.
    visits = visits.withColumn("event_time", F.timestamp_micros(epoch_micros("visit_date")))
    counts = (
        visits.withWatermark("event_time", LATE_ROWS_WINDOW)
        .groupBy(F.window("event_time", "1 day").alias("day"), "source", "medium")
        .agg(F.count(F.lit(1)).alias("total_visits"))
    )
    keys = ["visit_day", "utm_source", "utm_medium"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.date_from_unix_date(
                F.floor(F.unix_micros(F.col("day.start")) / F.lit(86_400_000_000)).cast("int")
            ).alias("visit_day"),
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            "total_visits",
            F.lit(batch_id).alias("batch_id"),
        )
        merge_state(spark, out, rows, keys, lambda: F.col("batch_id"), [*keys, "total_visits", "batch_id"])

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", cp)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return _read_or_empty(spark, out, "visit_day date, utm_source string, utm_medium string, total_visits bigint").select(
        *keys, "total_visits"
    )


def stream_spend_totals(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running spend per day, UTM triple and platform from both spend streams.

    Back-dated lines must still count, so there is no watermark: the state
    holds one running sum per (day, triple, platform), a number bounded by
    campaigns and days, not by lines.
    """
    out, cp = _places(spark, "stream_spend_totals", tables_dir)
    lines = stream_ads(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    totals = lines.groupBy(F.col("campaign_date").alias("spend_date"), *UTM, "ad_platform").agg(
        F.sum("daily_spent").alias("daily_spent")
    )
    keys = ["spend_date", *UTM, "ad_platform"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_state(
            spark,
            out,
            batch.withColumn("batch_id", F.lit(batch_id)),
            keys,
            lambda: F.col("batch_id"),
            [*keys, "daily_spent", "batch_id"],
        )

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", cp)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    schema = "spend_date date, utm_source string, utm_medium string, utm_campaign string, ad_platform string, daily_spent bigint"
    return _read_or_empty(spark, out, schema).select(*keys, "daily_spent")


def stream_visit_journeys(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Finished journeys of all visitors, each stored once, as soon as no late visit can change it.

    A journey ends with 30 minutes without a visit.  Visits arrive up to seven days
    late and may join two journeys, so a journey is final, and leaves the stream's
    state, seven days after it ended.  Until then it isn't reported.

    All journeys of a batch pass through the state, so it is kept on disk.  A
    crawler's visits are merged into journeys before they meet in one task.
    """
    out, cp = _places(spark, "stream_visit_journeys", tables_dir)
    visits = stream_sessions(spark, tables_dir, max_files_per_trigger=max_files_per_trigger).dropna(subset=["visitor_id", "visit_date"])
    visits = visits.withColumn("event_time", F.timestamp_micros(epoch_micros("visit_date")))
    first = F.struct(F.struct("visit_date", *asc_nulls_last("source", "medium")).alias("k"), "source", "medium")
    finished = (
        visits.withWatermark("event_time", LATE_ROWS_WINDOW)
        .groupBy("visitor_id", F.session_window("event_time", JOURNEY_GAP))
        .agg(
            F.min("visit_date").alias("journey_start"),
            F.max("visit_date").alias("journey_end"),
            F.count("*").alias("visits"),
            F.min(first).alias("first"),
            F.count_if(is_paid()).alias("paid_visits"),
        )
        .select(*JOURNEY_COLUMNS[:4], F.col("first.source").alias("first_source"), F.col("first.medium").alias("first_medium"), "paid_visits")
    )
    with state_on_disk(spark):
        query = finished.writeStream.format("parquet").option("checkpointLocation", cp).trigger(availableNow=True).start(out)
    run_to_end(query)
    return spark.read.schema(finished.schema).parquet(out)


def leads_stream_upsert(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current-state lead table up to date from the lead export stream.

    Every row carries its arrival (the file's time, the file, the row); each batch is merged
    by lead_id keeping the latest position, so batches may be re-delivered
    or split differently after a restart without changing the result.
    """
    out, cp = _places(spark, "leads_stream", tables_dir)
    leads = stream_leads(spark, tables_dir, stored_order=True, max_files_per_trigger=max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, out, batch, "lead_id", ["src_time", *ORDER_COLUMNS], LEAD_FIELDS)

    query = leads.writeStream.foreachBatch(upsert).option("checkpointLocation", cp).trigger(availableNow=True).start()
    run_to_end(query)
    schema = "visitor_id string, lead_id string, created_at timestamp_ntz, amount bigint, closing_reason string, status_id int"
    return _read_or_empty(spark, out, schema).select(*LEAD_FIELDS)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    stored = read_state(spark, path)
    return stored if stored is not None else spark.createDataFrame([], schema)


STREAM_ATTRIBUTION_COLUMNS = ["visitor_id", "visit_date", *UTM, "lead_id", "created_at", "amount"]


def _visit_rank():
    """Latest visit first, then the smallest tags (NULLs last); min() picks the best."""
    return F.struct(
        F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - visit_date").alias("age"),
        F.col("utm_source").isNull().alias("n0"),
        F.col("utm_source").alias("s"),
        F.col("utm_medium").isNull().alias("n1"),
        F.col("utm_medium").alias("m"),
        F.col("utm_campaign").isNull().alias("n2"),
        F.col("utm_campaign").alias("c"),
    )


def stream_last_paid_click(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each visitor's current last paid visit and its first later lead, kept up to date.

    Visits and leads arrive as one stream of events, late and in any order.
    Per batch: new paid visits are merged into the per-visitor last-visit
    state and new leads into the stored leads, both bucketed by visitor; then only
    the visitors the batch touched are attributed again, from their own buckets,
    and their rows replace the old ones.  Every step is an idempotent write,
    so a batch replayed after a failure gives the same table.
    """
    out, cp = _places(spark, "stream_last_paid_click", tables_dir)
    visit_state, lead_store, result = out + "/visits", out + "/leads", out + "/result"
    visits = stream_sessions(spark, tables_dir, max_files_per_trigger=max_files_per_trigger).select(
        F.lit("visit").alias("kind"),
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        F.lit(None).cast("string").alias("lead_id"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("long").alias("amount"),
        F.lit(None).cast("string").alias("closing_reason"),
        F.lit(None).cast("int").alias("status_id"),
    )
    leads = stream_leads(spark, tables_dir, max_files_per_trigger=max_files_per_trigger).select(
        F.lit("lead").alias("kind"),
        "visitor_id",
        F.lit(None).cast("timestamp_ntz").alias("visit_date"),
        *[F.lit(None).cast("string").alias(c) for c in UTM],
        "lead_id",
        "created_at",
        "amount",
        "closing_reason",
        "status_id",
    )
    # Other visits change no attribution, so they are left out before a batch is kept and shuffled.
    counts = (F.col("kind") == "lead") | (is_paid("utm_medium") & F.col("visit_date").isNotNull())
    events = visits.unionByName(leads).filter(F.col("visitor_id").isNotNull() & counts)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        paid = batch.filter(F.col("kind") == "visit")
        merge_state(
            spark, visit_state, paid, ["visitor_id"], _visit_rank, ["visitor_id", "visit_date", *UTM], "min"
        )
        new_leads = batch.filter(F.col("kind") == "lead")
        merge_state(spark, lead_store, new_leads, LEAD_FIELDS, lambda: F.lit(0), LEAD_FIELDS, bucket_by=["visitor_id"])

        touched = batch.select("visitor_id", bucket_of(["visitor_id"], DEFAULT_BUCKETS).alias("bucket")).distinct()
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        current = read_state(spark, visit_state, buckets)
        if current is None:  # these visitors have no paid visit yet; their leads wait in the store
            batch.unpersist()
            return
        current = current.join(touched, ["visitor_id", "bucket"], "left_semi")
        stored = read_state(spark, lead_store, buckets)
        if stored is None:
            stored = new_leads
        lead_rows = stored.select(F.col("visitor_id").alias("l_visitor"), *[c for c in LEAD_FIELDS if c != "visitor_id"])
        joined = current.join(
            lead_rows,
            (current["visitor_id"] == lead_rows["l_visitor"]) & (lead_rows["created_at"] >= current["visit_date"]),
            "left",
        )
        best = F.min(F.struct(earliest_lead_key().alias("k"), "lead_id", "created_at", "amount")).alias("l")
        rows = joined.groupBy("visitor_id", "visit_date", *UTM).agg(best).select(
            "visitor_id", "visit_date", *UTM, "l.lead_id", "l.created_at", "l.amount"
        )
        merge_state(
            spark,
            result,
            rows.withColumn("batch_id", F.lit(batch_id)),
            ["visitor_id"],
            lambda: F.col("batch_id"),
            [*STREAM_ATTRIBUTION_COLUMNS, "batch_id"],
        )
        batch.unpersist()

    query = events.writeStream.foreachBatch(apply).option("checkpointLocation", cp).trigger(availableNow=True).start()
    run_to_end(query)
    schema = (
        "visitor_id string, visit_date timestamp_ntz, utm_source string, utm_medium string, "
        "utm_campaign string, lead_id string, created_at timestamp_ntz, amount bigint"
    )
    return _read_or_empty(spark, result, schema).select(*STREAM_ATTRIBUTION_COLUMNS)


SESSIONS_STREAM_APPEND_SQL = """
SELECT *, CAST(visit_date AS DATE) AS visit_day FROM sessions
WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
"""

STREAM_DAILY_TRAFFIC_SQL = """
SELECT CAST(visit_date AS DATE), source, medium, count(*) FROM sessions
WHERE visit_date IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_SPEND_TOTALS_SQL = """
SELECT campaign_date, utm_source, utm_medium, utm_campaign, ad_platform, CAST(sum(daily_spent) AS BIGINT)
FROM (SELECT *, 'vk' AS ad_platform FROM vk_ads UNION ALL SELECT *, 'yandex' FROM ya_ads)
GROUP BY ALL
"""

STREAM_VISIT_JOURNEYS_SQL = f"""
SELECT * FROM ({VISIT_JOURNEYS_SQL}) AS j(visitor_id, journey_start, journey_end, visits, first_source, first_medium, paid_visits)
WHERE journey_end + INTERVAL 30 MINUTE < (SELECT max(visit_date) - INTERVAL 7 DAY FROM sessions WHERE visitor_id IS NOT NULL)
"""

LEADS_STREAM_UPSERT_SQL = """
SELECT visitor_id, lead_id, created_at, amount, closing_reason, status_id FROM (
  SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY file_row_number DESC) AS k
  FROM leads_ordered) WHERE k = 1
"""

STREAM_LAST_PAID_CLICK_SQL = f"""
SELECT visitor_id, visit_date, utm_source, utm_medium, utm_campaign, lead_id, created_at, amount FROM (
  SELECT p.*, l.lead_id, l.created_at, l.amount,
         row_number() OVER (PARTITION BY p.visitor_id ORDER BY l.created_at NULLS LAST,
           l.lead_id NULLS LAST, l.amount NULLS LAST, l.status_id NULLS LAST,
           l.closing_reason NULLS LAST) AS lrn
  FROM (SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium,
               campaign AS utm_campaign
        FROM (SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date DESC,
                     source NULLS LAST, medium NULLS LAST, campaign NULLS LAST) AS rn
              FROM sessions
              WHERE {S.PAID}
                AND visitor_id IS NOT NULL AND visit_date IS NOT NULL) WHERE rn = 1) p
  LEFT JOIN leads l ON l.visitor_id = p.visitor_id AND l.created_at >= p.visit_date)
WHERE lrn = 1
"""
