"""Repair of campaign tags that were misspelt in links.

Money is booked under the tag that the ad platform knows.  A visit whose link
carries a slightly different tag counts for another campaign, one without any
spend, and the real campaign looks dearer than it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.operators.similar_text import similar_pairs
from adcredit.operators.spend import UTM, tag_platforms
from adcredit.plans import sqltext as S
from adcredit.plans.analysis import normalize_tag
from adcredit.plans.leads import source_scope
from adcredit.sources import read_ads, read_sessions
from adcredit.sources.sinks import checkpoint_dir, output_path, write_table

MOST_EDITS = 2
# One edit is allowed for so many characters of a campaign name.
CHARS_PER_EDIT = 5

TAG = ["source", "medium", "campaign"]


def _folded(tags: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Adds what two tags must share, and the campaign as ``<prefix>_campaign`` without case and outer white space."""
    source, medium, campaign = (normalize_tag(F.col(c)) for c in columns)
    return tags.withColumns(
        {"same_source": source, "same_medium": medium, f"{prefix}_campaign": campaign, "same_digits": F.regexp_replace(campaign, "[^0-9]", "")}
    )


def repaired_tags(visit_tags: DataFrame, spend_tags: DataFrame) -> DataFrame:
    """The nearest spend tag of each visit tag that has no spend of its own.

    ``visit_tags`` has ``source, medium, campaign`` and ``visits``; ``spend_tags``
    has ``utm_source, utm_medium, utm_campaign`` and ``lines``; one row a tag each.
    Tags with a NULL part are neither repaired nor used.  Source and medium must
    agree but for case and outer white space, and so must all digits of the
    campaign, because numbers tell campaigns apart.  Of equally near tags the one
    with most spend lines is taken, then the smallest.
    """
    unspent = visit_tags.join(spend_tags.select(*[F.col(u).alias(t) for u, t in zip(UTM, TAG)]), TAG, "left_anti")
    pairs = similar_pairs(
        _folded(unspent.dropna(subset=TAG), TAG, "visit"),
        _folded(spend_tags.dropna(subset=UTM), UTM, "spend"),
        "visit_campaign",
        "spend_campaign",
        ["same_source", "same_medium", "same_digits"],
        MOST_EDITS,
        F.least(F.lit(MOST_EDITS), F.floor(F.char_length("visit_campaign") / CHARS_PER_EDIT).cast("int")),
    )
    nearest = F.min(F.struct("edits", (-F.col("lines")).alias("fewest"), *UTM))
    return pairs.groupBy(*TAG, "visits").agg(nearest.alias("to")).select(*TAG, "visits", "to.edits", *[f"to.{u}" for u in UTM])


def repaired_visits_path(spark: SparkSession, tables_dir: str) -> str:
    return output_path(spark, f"repaired_visits/src={source_scope(tables_dir)}")


def campaign_tag_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt visit tags with the spend tag that each one is repaired to.

    Also stores all visits as ``repaired_visits``: their tags repaired, and the tags
    as recorded beside them in ``recorded_source``, ``_medium`` and ``_campaign``.
    """
    checkpoint_dir(spark)
    sessions = read_sessions(spark, tables_dir)
    spend_tags = tag_platforms(read_ads(spark, tables_dir)).groupBy(*UTM).agg(F.count("*").alias("lines"))
    repairs = repaired_tags(sessions.groupBy(*TAG).agg(F.count("*").alias("visits")), spend_tags).checkpoint()

    # The repairs are few, so they are usually sent to the visits; if not, the join can be split at a frequent tag.
    recorded = sessions.withColumnsRenamed({t: f"recorded_{t}" for t in TAG})
    targets = repairs.select(*[F.col(t).alias(f"recorded_{t}") for t in TAG], *UTM)
    visits = recorded.join(targets, [f"recorded_{t}" for t in TAG], "left")
    is_repaired = F.col("utm_campaign").isNotNull()
    tags = [F.when(is_repaired, F.col(u)).otherwise(F.col(f"recorded_{t}")).alias(t) for u, t in zip(UTM, TAG)]
    rest = [c for c in sessions.columns if c not in TAG]
    write_table(visits.select(*rest, *tags, *[f"recorded_{t}" for t in TAG]), repaired_visits_path(spark, tables_dir))

    return repairs.select(
        *[F.col(t).alias(u) for u, t in zip(UTM, TAG)], *[F.col(u).alias(f"repaired_{t}") for u, t in zip(UTM, TAG)], "edits", "visits"
    )


# Compares every visit tag with every spend tag. The pattern strips white space of any script.
_FOLD = r"lower(regexp_replace({}, '^[\s\x0b\x85\p{{Z}}]+|[\s\x0b\x85\p{{Z}}]+$', '', 'g'))"

CAMPAIGN_TAG_REPAIR_SQL = f"""
WITH spend AS (
  SELECT utm_source, utm_medium, utm_campaign, count(*) AS lines, {_FOLD.format("utm_campaign")} AS name
  FROM {S.ALL_SPEND} WHERE utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL GROUP BY ALL
), visit AS (
  SELECT source, medium, campaign, count(*) AS visits, {_FOLD.format("campaign")} AS name
  FROM sessions
  WHERE source IS NOT NULL AND medium IS NOT NULL AND campaign IS NOT NULL
    AND (source, medium, campaign) NOT IN (SELECT (utm_source, utm_medium, utm_campaign) FROM spend)
  GROUP BY ALL
), near AS (
  SELECT v.*, s.* EXCLUDE (name), levenshtein(v.name, s.name) AS edits
  FROM visit v JOIN spend s
    ON {_FOLD.format("v.source")} = {_FOLD.format("s.utm_source")} AND {_FOLD.format("v.medium")} = {_FOLD.format("s.utm_medium")}
   AND regexp_replace(v.name, '[^0-9]', '', 'g') = regexp_replace(s.name, '[^0-9]', '', 'g')
)
SELECT source, medium, campaign, utm_source, utm_medium, utm_campaign, edits, visits FROM near
WHERE edits <= least({MOST_EDITS}, length(name) // {CHARS_PER_EDIT})
QUALIFY row_number() OVER (PARTITION BY source, medium, campaign
                           ORDER BY edits, lines DESC, utm_source, utm_medium, utm_campaign) = 1
"""
