"""State tables keep their rows when a merge stops, and take the best row of each key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adcredit.operators import state


def _merge(spark, path, rows):
    updates = spark.createDataFrame(rows, "k string, v int, rank int")
    state.merge_state(spark, path, updates, ["k"], lambda: F.col("rank"), ["k", "v", "rank"], buckets=4)


def _rows(spark, path):
    return {r.k: r.v for r in state.read_state(spark, path).collect()}


def test_stopped_merge_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    assert state.read_state(spark, path) is None
    first = {f"k{i}": i for i in range(40)}
    _merge(spark, path, [(k, v, 1) for k, v in first.items()])
    assert _rows(spark, path) == first

    def stop(*args):
        raise RuntimeError("stopped before the commit")

    newer = [("k3", 300, 2), ("k4", 400, 0), ("new", 7, 1)]
    with monkeypatch.context() as m:
        m.setattr(state, "_commit", stop)
        with pytest.raises(RuntimeError):
            _merge(spark, path, newer)
    assert _rows(spark, path) == first
    for _ in range(3):  # a batch may be delivered again
        _merge(spark, path, newer)
        assert _rows(spark, path) == first | {"k3": 300, "new": 7}


def test_merge_without_updates_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    _merge(spark, path, [])
    assert state.read_state(spark, path) is None
    _merge(spark, path, [("a", 1, 1)])
    _merge(spark, path, [])
    assert _rows(spark, path) == {"a": 1}


def test_unreadable_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    path = tmp_path / "table"
    (path / "commits" / "version=1").mkdir(parents=True)
    (path / "commits" / "version=1" / "part-0.parquet").write_text("not a Parquet file, made up for the test")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        _merge(spark, str(path), [("a", 1, 1)])


def test_reading_and_merging_stay_as_cheap_after_many_merges(spark, tmp_path):
    path = str(tmp_path / "table")
    _merge(spark, path, [(f"k{i}", i, 1) for i in range(40)])
    files = len(state.read_state(spark, path).inputFiles())
    for rank in range(2, 8):
        _merge(spark, path, [("k3", rank, rank)])
    assert len(state.read_state(spark, path).inputFiles()) <= files
    assert len(list((tmp_path / "table" / "commits").glob("*/*.parquet"))) == 2
    assert _rows(spark, path)["k3"] == 7


def test_one_bucket_holds_all_rows_of_what_it_is_dealt_by(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(f"k{i % 10}", i) for i in range(40)], "k string, v int")
    for _ in range(2):
        state.merge_state(spark, path, rows, ["k", "v"], lambda: F.lit(0), ["k", "v"], buckets=4, bucket_by=["k"])
    [bucket] = {r.b for r in rows.where("k = 'k3'").select(state.bucket_of(["k"], 4).alias("b")).collect()}
    part = state.read_state(spark, path, [bucket])
    assert sorted(r.v for r in part.where("k = 'k3'").collect()) == [3, 13, 23, 33]
    assert part.count() < state.read_state(spark, path).count() == 40
