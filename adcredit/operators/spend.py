"""Advertising spend: platform union, daily sums and the dashboard cost lookup.

Spend lines may repeat for one day and UTM triple; they add up.  Zero and
negative lines (corrections) count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.dates import calendar_date

UTM = ["utm_source", "utm_medium", "utm_campaign"]
SPEND_KEY = ["spend_date", *UTM]


def tag_platforms(ads: dict[str, DataFrame]) -> DataFrame:
    """All spend lines of every platform, with an ``ad_platform`` label."""
    tagged = [df.withColumn("ad_platform", F.lit(name)) for name, df in ads.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def daily_ad_spend(ads: dict[str, DataFrame]) -> DataFrame:
    """Spend per platform, day and UTM triple (NULL keys group together)."""
    return (
        tag_platforms(ads)
        .groupBy(F.col("campaign_date").alias("spend_date"), *UTM, "ad_platform")
        .agg(F.sum("daily_spent").alias("daily_spent"))
        .select("spend_date", *UTM, "ad_platform", "daily_spent")
    )


def sum_spend_by_day(ads: dict[str, DataFrame]) -> DataFrame:
    """Spend of all platforms added together per day and UTM triple."""
    return (
        tag_platforms(ads)
        .groupBy(F.col("campaign_date").alias("spend_date"), *UTM)
        .agg(F.sum("daily_spent").alias("total_cost"))
    )


def platform_daily_cost(ads: DataFrame) -> DataFrame:
    """One platform's spend per day and complete (no NULL part) UTM triple."""
    keyed = ads.filter(
        F.col("campaign_date").isNotNull()
        & F.col("utm_source").isNotNull()
        & F.col("utm_medium").isNotNull()
        & F.col("utm_campaign").isNotNull()
    )
    return keyed.groupBy(F.col("campaign_date").alias("cost_day"), *UTM).agg(
        F.sum("daily_spent").alias("cost")
    )


def attach_daily_cost(
    visits: DataFrame, ads: dict[str, DataFrame], priority: tuple[str, ...] = ("yandex", "vk")
) -> DataFrame:
    """Add ``cost``: the visit day's spend on its exact UTM triple.

    Platforms are looked up in ``priority`` order and the first one with a
    line for the key wins; the others' spend on that key is not added.  A
    NULL date or tag matches nothing.  Each lookup is a left equi-join on
    (day, triple) against spend aggregated to one row per key, so visits
    never fan out; Spark broadcasts the spend side when its estimated size
    is under the broadcast threshold and sort-merges it otherwise.
    """
    out = visits.withColumn("cost_day", calendar_date("visit_date"))
    cost_columns = []
    for i, platform in enumerate(priority):
        cost = platform_daily_cost(ads[platform]).withColumnRenamed("cost", f"cost_{i}")
        out = out.join(cost, ["cost_day", *UTM], "left")
        cost_columns.append(F.col(f"cost_{i}"))
    return out.withColumn("cost", F.coalesce(*cost_columns)).drop(
        "cost_day", *[f"cost_{i}" for i in range(len(priority))]
    )
