"""Similar texts against all pairs, and the repair of misspelt tags. All tags here are made up for the test."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from adcredit.operators.similar_text import similar_pairs
from adcredit.plans import tags
from tests.conftest import assert_same_rows, check_against_sql


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_similar_pairs_match_all_pairs(spark, most):
    rng = random.Random(most)

    def name(n):
        return "".join(rng.choice("aab") for _ in range(n))

    left = sorted({(name(rng.randrange(14)), rng.choice("xy")) for _ in range(120)}) + [("", "x"), (None, "x"), ("aab" * 200, "x")]
    right = sorted({(name(rng.randrange(14)), rng.choice("xy")) for _ in range(120)}) + [("", "x"), ("aab", None), ("aab" * 199 + "ab", "x")]
    con = duckdb.connect()
    expected = [
        (b, a, other, edits)
        for a, b in left
        for other, block in right
        if a is not None and b == block
        for (edits,) in con.execute("SELECT levenshtein(?, ?)", [a, other]).fetchall()
        if edits <= min(most, len(a) // 3)
    ]
    allowed = F.least(F.lit(most), F.floor(F.char_length("name") / 3).cast("int"))
    got = similar_pairs(
        spark.createDataFrame(left, "name string, block string"), spark.createDataFrame(right, "other string, block string"),
        "name", "other", ["block"], most, allowed,
    )
    assert_same_rows(got.select("block", "name", "other", "edits").distinct().collect(), set(expected))
    assert len(expected) > 10


def test_nearest_tag_is_taken(spark):
    spend = [("vk", "cpc", "spring-sale-24", 5), ("VK", "cpc", "spring-sale-24", 9), ("vk", "cpc", "spring-sail-24", 9), ("vk", "cpm", "summer", 1)]
    visits = {
        ("vk", "cpc", "sprng-sale-24"): ("VK", "cpc", "spring-sale-24", 1),  # more spend lines
        ("vk", "cpc", "spring-sailt-24"): ("vk", "cpc", "spring-sail-24", 1),  # fewer edits
        ("vk ", "CPC", " Spring-Sale-24"): ("VK", "cpc", "spring-sale-24", 0),
        ("vk", "cpc", "spring-sale-25"): None,  # another number
        ("vk", "cpm", "sumer"): ("vk", "cpm", "summer", 1),
        ("vk", "cpm", "sume"): None,  # too short for an edit
        ("vk", "cpc", "summer"): None,  # another medium
        ("vk", "cpm", "summer"): None,  # has spend
        ("vk", "cpm", None): None,
    }
    got = tags.repaired_tags(
        spark.createDataFrame([(*tag, i) for i, tag in enumerate(visits)], "source string, medium string, campaign string, visits long"),
        spark.createDataFrame(spend, "utm_source string, utm_medium string, utm_campaign string, lines long"),
    )
    expected = [(*tag, *to[:3], to[3], i) for i, (tag, to) in enumerate(visits.items()) if to]
    assert_same_rows(got.select(*tags.TAG, *tags.UTM, "edits", "visits").collect(), expected)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_repair_matches_sql_and_stores_all_visits(spark, data_root, which):
    tables = str(data_root / which)
    got = tags.campaign_tag_repair(spark, tables)
    check_against_sql(got, tables, tags.CAMPAIGN_TAG_REPAIR_SQL)
    stored = spark.read.parquet(tags.repaired_visits_path(spark, tables))
    assert stored.count() == spark.read.parquet(f"{tables}/sessions.parquet").count()
    changed = stored.where("NOT (source <=> recorded_source AND medium <=> recorded_medium AND campaign <=> recorded_campaign)")
    assert changed.count() == got.agg(F.sum("visits")).first()[0]
