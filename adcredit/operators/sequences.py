"""Ordered per-visitor sequences without sorting a whole visitor in one task.

Journeys and paths depend on the order of a visitor's visits.  A window
partitioned by visitor would sort every visit of a crawler (a tenth of all
visits) in a single task.  Here the order is broken into (visitor, hour)
buckets: windows run inside a bucket, each bucket is reduced to a short
summary, and the summaries are stitched together per visitor.  The number of
summaries per visitor is bounded by the hours in which it was active, not by
its visits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.dates import epoch_micros
from adcredit.functions.ordering import asc_nulls_last

HOUR_MICROS = 3_600_000_000


def hour_bucket(ts: str = "visit_date") -> Column:
    """Whole hours since 1970-01-01 of a wall-clock timestamp."""
    return F.floor(epoch_micros(ts) / F.lit(HOUR_MICROS)).cast("long")


def by_hour(rows: DataFrame) -> DataFrame:
    """Adds ``bucket`` and spreads the rows by (visitor, hour).

    The explicit shuffle matters after a join on the visitor: windows over
    (visitor, hour) would otherwise run on the join's partitions, where all
    visits of a crawler lie in one.
    """
    return rows.withColumn("bucket", hour_bucket("visit_date")).repartition("visitor_id", "bucket")


def collapsed_paths(touches: DataFrame, label: str, order: list[str], per_visitor: tuple[str, ...] = ()) -> DataFrame:
    """Per visitor, ``label`` values in ``order`` (ascending, NULLs last), repeats collapsed.

    ``touches`` has visitor_id, visit_date, the label and the order columns.
    Returns (visitor_id, path array<string>) and the ``per_visitor`` columns, which
    hold one value in all rows of a visitor.  Inside a bucket only the rows
    that start a new run are kept, so a bucket's segment is as long as its
    runs.  A segment that starts as the one before ended loses its first
    value; the rest are joined in time order.
    """
    in_bucket = Window.partitionBy("visitor_id", "bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    starts = by_hour(touches).withColumn("prev", F.lag(label).over(in_bucket)).filter(
        F.col("prev").isNull() | (F.col("prev") != F.col(label))
    )
    keyed = F.struct(F.struct(*asc_nulls_last(*order)).alias("k"), F.col(label).alias("v"))
    segments = starts.groupBy("visitor_id", "bucket", *per_visitor).agg(
        F.array_sort(F.collect_list(keyed)).alias("s")
    ).select("visitor_id", "bucket", *per_visitor, F.transform("s", lambda x: x["v"]).alias("segment"))
    tail = F.lag(F.element_at("segment", -1)).over(Window.partitionBy("visitor_id").orderBy("bucket"))
    goes_on = F.coalesce(tail == F.element_at("segment", 1), F.lit(False))
    pieces = segments.select(
        "visitor_id",
        "bucket",
        *per_visitor,
        F.when(goes_on, F.slice("segment", F.lit(2), F.size("segment") - 1)).otherwise(F.col("segment")).alias("piece"),
    )
    in_time = F.array_sort(F.collect_list(F.struct("bucket", "piece")))
    return pieces.groupBy("visitor_id", *per_visitor).agg(F.flatten(F.transform(in_time, lambda x: x["piece"])).alias("path"))


def journeys(
    visits: DataFrame, measures: dict[str, tuple[Callable[[Column], Column], Column]], gap_minutes: int = 30
) -> DataFrame:
    """Each visitor's journeys: visits without a gap longer than ``gap_minutes`` between them.

    ``visits`` has visitor_id and visit_date (both non-NULL).  ``measures``
    maps a column name to an aggregate that can be applied to its own results
    (sum, min, max) and the value it takes per visit.  Returns visitor_id,
    journey (1, 2, ... per visitor), journey_start, journey_end and the measures.

    A window inside each (visitor, hour) bucket cuts it into pieces at the
    gaps; the pieces, one to a few an hour, are then joined over the visitor.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    in_bucket = Window.partitionBy("visitor_id", "bucket").orderBy("visit_date")
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = F.coalesce(F.col("visit_date") - F.lag("visit_date").over(in_bucket) > gap, F.lit(False))
    cut = by_hour(visits).withColumn("late", late.cast("int")).withColumn("piece", F.sum("late").over(so_far))
    pieces = cut.groupBy("visitor_id", "bucket", "piece").agg(
        F.min("visit_date").alias("starts"),
        F.max("visit_date").alias("ends"),
        *[combine(value).alias(name) for name, (combine, value) in measures.items()],
    )
    in_time = Window.partitionBy("visitor_id").orderBy("bucket", "piece")
    opens = F.coalesce(F.col("starts") - F.lag("ends").over(in_time) > gap, F.lit(True))
    numbered = pieces.withColumn("opens", opens.cast("int")).withColumn(
        "journey", F.sum("opens").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("visitor_id", "journey").agg(
        F.min("starts").alias("journey_start"),
        F.max("ends").alias("journey_end"),
        *[combine(F.col(name)).alias(name) for name, (combine, _) in measures.items()],
    )
