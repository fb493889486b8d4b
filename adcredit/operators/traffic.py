"""Traffic aggregates over the visit log.

Distinct visitor counts are exact (``count(DISTINCT)``): Spark plans a
distinct count as two aggregation rounds keyed first by (group, visitor),
which pre-aggregates on the map side and splits a crawler's rows across
tasks by their group key instead of collecting them in one place.

Where several reports count the same visits by different groups,
``count_new_visitors`` does it for all of them in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date, month_start, week_start


def count_new_visitors(sessions: DataFrame) -> DataFrame:
    """Visits per source, medium and day, with the visitors who are new there to each wider group.

    A visitor is new in the first row that a group has of them, so the distinct
    visitors of a week, month, channel or source, or of all visits, are a plain sum.
    Only one row per visitor, channel and day goes to the visitor's task, so a
    crawler's share grows with its active days, not with its visits.
    """
    channel = ["source", "medium"]
    days = sessions.groupBy("visitor_id", *channel, calendar_date("visit_date").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    # In this order, a visitor's rows of one source, channel, month or week follow each other.
    in_order = Window.partitionBy("visitor_id").orderBy(*channel, "visit_date")
    before = {f"{c}_before": F.lag(c).over(in_order) for c in [*channel, "visit_date"]}
    ranked = days.withColumns({"nth": F.row_number().over(in_order), **before})
    new = {"all": F.col("nth") == 1}
    new["source"] = new["all"] | ~F.col("source").eqNullSafe(F.col("source_before"))
    new["channel"] = new["source"] | ~F.col("medium").eqNullSafe(F.col("medium_before"))
    new["month"] = new["channel"] | ~month_start("visit_date").eqNullSafe(month_start("visit_date_before"))
    new["week"] = new["channel"] | ~week_start("visit_date").eqNullSafe(week_start("visit_date_before"))
    new["day"] = F.lit(True)
    known = F.col("visitor_id").isNotNull()
    return ranked.groupBy(*channel, "visit_date").agg(
        F.sum("visits").alias("visits"),
        *[F.count_if(known & first).alias(f"new_in_{group}") for group, first in new.items()],
    )


def distinct_visitors(sessions: DataFrame, group: str) -> Column:
    """Distinct non-NULL visitors per ``group``, from visits or from their ``count_new_visitors``."""
    new = f"new_in_{group}"
    return F.coalesce(F.sum(new), F.lit(0)) if new in sessions.columns else F.count_distinct("visitor_id")


def all_visits(sessions: DataFrame) -> Column:
    """Number of visits, from visits or from their ``count_new_visitors``."""
    return F.coalesce(F.sum("visits"), F.lit(0)) if "visits" in sessions.columns else F.count(F.lit(1))


def visits_and_visitors(sessions: DataFrame, keys: list[Column | str], group: str) -> DataFrame:
    """Distinct non-NULL visitors and all rows per ``keys`` (NULL keys group), which make up a ``group``."""
    return sessions.groupBy(*keys).agg(
        distinct_visitors(sessions, group).alias("unique_visitors"),
        all_visits(sessions).alias("total_visits"),
    )
