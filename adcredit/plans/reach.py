"""Distinct visitors over any range of days, from one small summary a day.

Daily visitor counts can't be added up: who came on three days would count three
times.  Sketches can be merged, so each day is summarised once and every question
about a range is answered without reading the visits again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date
from adcredit.plans.leads import source_scope
from adcredit.sources import read_sessions
from adcredit.sources.sinks import output_path, write_table

# A sketch of 2**14 registers takes 8 kB at most and is off by 0.8 % (one standard
# deviation), so that an error of 5 % stays out of reach over very many ranges.
SKETCH_BITS = 14


def daily_visitor_summaries(sessions: DataFrame) -> DataFrame:
    """``utm_source, day, visitors, total_visits`` per source and day; ``visitors`` is a sketch of the ids.

    NULL is a source.  Visits without a date are left out; those without a visitor
    id count as visits only.
    """
    return (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(F.col("source").alias("utm_source"), calendar_date("visit_date").alias("day"))
        .agg(F.hll_sketch_agg("visitor_id", SKETCH_BITS).alias("visitors"), F.count("*").alias("total_visits"))
    )


def reach_of_ranges(summaries: DataFrame) -> DataFrame:
    """Visitors and visits of each source from each of its days to each later one, single days included.

    Days in between need not have visits.  For each first day the summaries are
    merged one after another, so a range costs one merge however long it is.
    """
    first = summaries.select(F.col("utm_source").alias("source"), F.col("day").alias("first_day"))
    so_far = Window.partitionBy("utm_source", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        summaries.join(first, F.col("utm_source").eqNullSafe(F.col("source")) & (F.col("first_day") <= F.col("day")))
        .select(
            "utm_source",
            "first_day",
            F.col("day").alias("last_day"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors").over(so_far)).alias("approx_unique_visitors"),
            F.sum("total_visits").over(so_far).alias("total_visits"),
        )
    )


def visitor_reach_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the daily summaries of all visits and answers every range of days from them."""
    path = output_path(spark, f"daily_visitor_summaries/src={source_scope(tables_dir)}")
    return reach_of_ranges(write_table(daily_visitor_summaries(read_sessions(spark, tables_dir)), path))


# Exact counts, which the estimates have to come near.
EXACT_REACH_SQL = """
WITH v AS (SELECT source, CAST(visit_date AS DATE) AS day, visitor_id FROM sessions WHERE visit_date IS NOT NULL),
d AS (SELECT DISTINCT source, day FROM v)
SELECT a.source, a.day, b.day, count(DISTINCT visitor_id), count(*)
FROM d a JOIN d b ON a.source IS NOT DISTINCT FROM b.source AND a.day <= b.day
JOIN v ON v.source IS NOT DISTINCT FROM a.source AND v.day BETWEEN a.day AND b.day
GROUP BY ALL
"""
