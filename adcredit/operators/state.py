"""Current-state tables kept up to date by idempotent merges.

A state table holds one row per key: the best version by a rank computed
from the row itself (newest export position, latest visit, last batch).  It
is split into buckets by a hash of the keys, and a merge rewrites only the
buckets its updates touch.

Every bucket has two places, ``slot=0`` and ``slot=1``.  A merge writes the
one not in use, then a small commit file that names the slot of every bucket.
A merge that stops before its commit leaves the table as it was.  Commits take
turns in two places as well, so neither reading nor merging gets slower with the
number of merges.

The rank travels with the row, so merging the same updates again, or
re-running a merge that stopped half-way, yields the same table: the best
version of every key wins however often it has been seen.  This is what
makes re-delivered streaming batches harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.sources.sinks import read_if_present

DEFAULT_BUCKETS = 64

RankFn = Callable[[], Column]


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def best_per_key(rows: DataFrame, keys: list[str], rank: RankFn, payload: list[str], best: str = "max") -> DataFrame:
    """The row with the greatest (or least) ``rank`` per key, as a partial aggregate."""
    agg = F.max if best == "max" else F.min
    values = [c for c in payload if c not in keys]
    picked = rows.groupBy(*keys).agg(agg(F.struct(rank().alias("_rank"), *[F.col(c) for c in values])).alias("m"))
    return picked.select(*keys, *[F.col("m")[c].alias(c) for c in values])


def latest_per_key(rows: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """The row with the greatest ``order`` columns per ``key``, order columns kept."""
    return best_per_key(
        rows, [key], lambda: F.struct(*[F.col(c) for c in order]), [*order, *payload], "max"
    ).select(key, *order, *[c for c in payload if c != key])


def _last_commit(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """Version of the last commit and the slot in use of every bucket; 0 and nothing without one."""
    commits = read_if_present(spark, f"{path}/commits")
    rows = commits.select("version", "bucket", "slot").collect() if commits is not None else []
    version = max((r.version for r in rows), default=0)
    return version, {r.bucket: r.slot for r in rows if r.version == version}


def _commit(spark: SparkSession, path: str, version: int, slots: dict[int, int]) -> None:
    rows = spark.createDataFrame([(version, *used) for used in sorted(slots.items())], "version long, bucket int, slot int")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{path}/commits/place={version % 2}")


def _read_buckets(spark: SparkSession, path: str, slots: dict[int, int]) -> DataFrame | None:
    if not slots:
        return None
    folders = [f"{path}/rows/slot={slot}/bucket={bucket}" for bucket, slot in sorted(slots.items())]
    return spark.read.option("basePath", f"{path}/rows").parquet(*folders).drop("slot")


def read_state(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The table as of its last commit, or None if it has no rows yet; of certain ``buckets`` only, if given.

    The result is lazy; use it before the second merge that follows.
    """
    slots = _last_commit(spark, path)[1]
    return _read_buckets(spark, path, {b: s for b, s in slots.items() if buckets is None or b in buckets})


def merge_state(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: list[str],
    rank: RankFn,
    payload: list[str],
    best: str = "max",
    buckets: int = DEFAULT_BUCKETS,
    bucket_by: list[str] | None = None,
) -> None:
    """Merge ``updates`` into the state table at ``path`` (created when missing).

    Rows are dealt into buckets by ``bucket_by``, some of the ``keys`` (all by default).
    ``buckets`` must stay the same for the life of a table.  It bounds what a
    small merge rewrites, not the writing tasks: large buckets are split.
    """
    bucket = bucket_of(bucket_by or keys, buckets)
    columns = [*keys, *[c for c in payload if c not in keys]]
    fresh = updates.select(*columns).withColumn("bucket", bucket).persist()
    touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
    if touched:
        version, slots = _last_commit(spark, path)
        current = _read_buckets(spark, path, {b: slots[b] for b in touched if b in slots})
        rows = fresh if current is None else current.select(*columns, "bucket").unionByName(fresh)
        free = {b: 1 - slots.get(b, 1) for b in touched}
        second = [b for b, slot in free.items() if slot == 1]
        (
            best_per_key(rows, keys, rank, columns, best)
            .withColumn("bucket", bucket)
            .withColumn("slot", F.col("bucket").isin(second).cast("int"))
            .hint("rebalance", F.col("bucket"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot", "bucket")
            .parquet(f"{path}/rows")
        )
        _commit(spark, path, version + 1, slots | free)
    fresh.unpersist()


def merge_latest(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str,
    order: list[str],
    payload: list[str],
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge keeping, per ``key``, the row with the greatest ``order`` columns."""
    merge_state(
        spark, path, updates, [key], lambda: F.struct(*[F.col(c) for c in order]), [*order, *payload], "max", buckets
    )
