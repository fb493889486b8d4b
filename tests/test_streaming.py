"""Streaming jobs survive a stop and restart with new files in between.

The tables are split into several files; the first run sees only part of
them, more files land, and a second run (a restart from the checkpoint) must
end with exactly the batch answer over all files.
"""

from __future__ import annotations

import tempfile
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adcredit.plans import campaigns, leads as lead_jobs
from adcredit.plans.ingest import ingest_sessions
from adcredit.sources import read_ads
from adcredit.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA
from adcredit.streaming import jobs
from tests.conftest import assert_same_rows

PARTS = 3


def _split(spark, source_dir: str, target: Path, name: str, parts: int, upto: int) -> None:
    """Write files ``0..upto-1`` of ``name`` split into ``parts`` row ranges, in stored order."""
    df = spark.read.parquet(f"{source_dir}/{name}.parquet").withColumn(
        "_i", F.col("_metadata.row_index")
    )
    n = df.count()
    step = -(-n // parts)
    for k in range(upto):
        chunk = df.filter((F.col("_i") >= k * step) & (F.col("_i") < (k + 1) * step)).orderBy("_i").drop("_i")
        out = target / f"{name}.parquet" / f"part-{k:03d}.parquet"
        chunk.coalesce(1).write.mode("overwrite").parquet(str(out) + ".tmp")
        produced = next((Path(str(out) + ".tmp")).glob("*.parquet"))
        produced.rename(out)


@pytest.fixture(scope="module")
def landing(spark, data_root):
    src = str(data_root / "sf0.001")
    root = Path(tempfile.mkdtemp(prefix="landing-"))
    for name in ("sessions", "leads", "vk_ads", "ya_ads"):
        _split(spark, src, root, name, PARTS, PARTS - 1)

    def land_rest():
        for name in ("sessions", "leads", "vk_ads", "ya_ads"):
            df = spark.read.parquet(f"{src}/{name}.parquet").withColumn("_i", F.col("_metadata.row_index"))
            n = df.count()
            step = -(-n // PARTS)
            k = PARTS - 1
            chunk = df.filter(F.col("_i") >= k * step).orderBy("_i").drop("_i")
            out = root / f"{name}.parquet" / f"part-{k:03d}.parquet"
            chunk.coalesce(1).write.mode("overwrite").parquet(str(out) + ".tmp")
            next(Path(str(out) + ".tmp").glob("*.parquet")).rename(out)

    return str(root), land_rest


def test_streams_resume_after_restart(spark, landing):
    tables_dir, land_rest = landing
    first_counts = {}
    for name in ("sessions_stream_append", "stream_daily_traffic", "stream_spend_totals",
                 "leads_stream_upsert", "stream_last_paid_click", "stream_visit_journeys"):
        first_counts[name] = getattr(jobs, name)(spark, tables_dir, max_files_per_trigger=1).count()
    land_rest()
    final = {
        name: getattr(jobs, name)(spark, tables_dir, max_files_per_trigger=1)
        for name in first_counts
    }
    # Appended visits: every usable row exactly once.
    assert_same_rows(final["sessions_stream_append"].collect(), ingest_sessions(spark, tables_dir).collect(), "append")
    # Running spend equals the batch spend.
    assert_same_rows(
        final["stream_spend_totals"].collect(), campaigns.ad_spend_by_platform(spark, tables_dir).collect(), "spend"
    )
    # Current lead state equals the batch current state.
    assert_same_rows(
        final["leads_stream_upsert"].collect(), lead_jobs.current_leads(spark, tables_dir).collect(), "leads"
    )
    # Live traffic: no row is late by more than the window here, so counts are exact.
    expected_traffic = (
        spark.read.parquet(f"{tables_dir}/sessions.parquet")
        .filter(F.col("visit_date").isNotNull())
        .groupBy(F.to_date("visit_date"), "source", "medium")
        .count()
        .collect()
    )
    assert_same_rows(final["stream_daily_traffic"].collect(), expected_traffic, "traffic")
    # Live attribution equals the batch attribution of visitors with a dated paid visit.
    from adcredit.plans.attribution import last_paid_click_one_lead

    expected = (
        last_paid_click_one_lead(spark, tables_dir)
        .filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .select(*jobs.STREAM_ATTRIBUTION_COLUMNS)
    )
    # Visitors whose only latest paid visit is undated are judged on dated visits by the stream.
    got = final["stream_last_paid_click"]
    undated = (
        spark.read.parquet(f"{tables_dir}/sessions.parquet")
        .filter(F.col("medium").isin("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social"))
        .filter(F.col("visit_date").isNull())
        .select("visitor_id")
    )
    assert_same_rows(
        got.join(undated, "visitor_id", "left_anti").collect(),
        expected.join(undated, "visitor_id", "left_anti").collect(),
        "attribution",
    )
    # Live journeys: all that ended more than seven days before the newest visit, each once.
    from adcredit.plans.multitouch import visit_journeys

    sessions = spark.read.parquet(f"{tables_dir}/sessions.parquet").where("visitor_id IS NOT NULL")
    final_until = sessions.agg(F.max("visit_date") - F.expr("INTERVAL 7 DAYS 30 MINUTES")).first()[0]
    finished = visit_journeys(spark, tables_dir).where(F.col("journey_end") < F.lit(final_until))
    assert_same_rows(final["stream_visit_journeys"].collect(), finished.collect(), "journeys")
    assert 0 < first_counts["stream_visit_journeys"] < finished.count()
    assert first_counts["sessions_stream_append"] < final["sessions_stream_append"].count()


def test_rerun_without_new_files_changes_nothing(spark, sf001):
    before = jobs.stream_spend_totals(spark, sf001).collect()
    after = jobs.stream_spend_totals(spark, sf001).collect()
    assert_same_rows(after, before, "rerun")


def test_a_new_checkpoint_folder_does_not_restart_a_stream(spark, data_root, scratch):
    """Every process gets a checkpoint folder of its own; streams go on from the progress beside their tables."""
    root = Path(tempfile.mkdtemp(prefix="landing-"))
    source = str(data_root / "sf0.001")
    _split(spark, source, root, "leads", 2, 1)
    (root / "sessions.parquet").mkdir()
    empty = spark.read.parquet(f"{source}/sessions.parquet").limit(0)
    empty.write.mode("append").parquet(str(root / "sessions.parquet"))
    # Leads alone: nothing to attribute yet, and no failure.
    assert jobs.stream_last_paid_click(spark, str(root)).count() == 0

    for name in ("vk_ads", "ya_ads"):
        _split(spark, source, root, name, 2, 1)
    jobs.stream_spend_totals(spark, str(root))
    spark.sparkContext.setCheckpointDir(str(scratch / "another-process"))
    for name in ("vk_ads", "ya_ads"):
        df = spark.read.parquet(f"{source}/{name}.parquet").withColumn("_i", F.col("_metadata.row_index"))
        df.where(F.col("_i") >= -(-df.count() // 2)).drop("_i").write.mode("append").parquet(str(root / f"{name}.parquet"))
    total = jobs.stream_spend_totals(spark, str(root)).agg(F.sum("daily_spent")).first()[0]
    batch = sum(df.agg(F.sum("daily_spent")).first()[0] for df in read_ads(spark, source).values())
    assert total == batch


def test_journey_state_is_on_disk_and_settings_are_given_back(spark, data_root):
    """Every journey passes through the stream's state, which must not have to fit in memory."""
    tables_dir = str(data_root / "sf0.001")
    before = dict(spark.conf.getAll)
    jobs.stream_visit_journeys(spark, tables_dir)
    assert dict(spark.conf.getAll) == before
    _, progress = jobs._places(spark, "stream_visit_journeys", tables_dir)
    assert "RocksDBStateStoreProvider" in spark.read.text(f"{progress}/offsets/0").agg(F.array_join(F.collect_list("value"), "")).first()[0]


def test_only_new_paid_visits_and_leads_are_attributed_again(spark, tmp_path, monkeypatch):
    """Made-up visits and leads; those without a visitor, a date or a paid medium change nothing."""
    noon, later = datetime(2023, 6, 1, 12), datetime(2023, 6, 2, 12)

    def land(visits, leads):
        for name, rows, schema in (("sessions", visits, SESSIONS_SCHEMA), ("leads", leads, LEADS_SCHEMA)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))

    attributed, merge = [], jobs.merge_state

    def noted(session, path, updates, *args, **kw):
        if path.endswith("/result"):
            attributed.append(sorted(r.visitor_id for r in updates.collect()))
        merge(session, path, updates, *args, **kw)

    monkeypatch.setattr(jobs, "merge_state", noted)
    click = ("v1", noon, "vk", "cpc", "a", None)
    land([click, click, ("v2", noon, "vk", "cpm", None, None), (None, noon, "vk", "cpc", "a", None)], [])
    jobs.stream_last_paid_click(spark, str(tmp_path))
    land(
        [("v1", later, "google", "organic", None, None), ("v1", None, "vk", "cpc", "b", None), ("v3", later, "vk", None, None, None)],
        [("v2", "L1", later, None, None, None), ("v2", "L1", later, None, None, None), (None, "L2", later, 5, "", 142)],
    )
    rows = jobs.stream_last_paid_click(spark, str(tmp_path)).collect()
    assert attributed == [["v1", "v2"], ["v2"]]
    assert sorted(map(tuple, rows)) == [
        ("v1", noon, "vk", "cpc", "a", None, None, None), ("v2", noon, "vk", "cpm", None, "L1", later, None)
    ]
