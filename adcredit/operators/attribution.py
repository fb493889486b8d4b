"""Visit-to-lead attribution.

Plan shape (last paid click):

1. filter the visits to the eligible ones (pushed into the Parquet scan);
2. pick each visitor's latest eligible visit with a partial aggregate
   (``pick_first``), so the shuffle carries at most one row per visitor per
   map task however skewed visitors are;
3. left-join the visitor's leads created at or after that visit.  The visit
   side now has one row per visitor, so the join cannot fan out visits and
   the time test stays a residual condition of an equi-join on visitor_id.

Picking the visit before joining gives what "join all visits to leads, then
keep the latest visit" gives, at visits + leads instead of visits x leads.
A NULL visitor_id is a group of its own on the visit side and never matches a
lead.  A visit with a NULL date counts as the latest and matches no lead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.functions.ordering import (
    earliest_lead_key,
    earliest_visit_key,
    latest_visit_key,
    pick_first,
)
from adcredit.functions.rules import is_not_organic, is_paid

VISIT_COLUMNS = ["visitor_id", "visit_date", "utm_source", "utm_medium", "utm_campaign"]
LEAD_COLUMNS = ["lead_id", "created_at", "amount", "closing_reason", "status_id"]
ATTRIBUTION_COLUMNS = VISIT_COLUMNS + LEAD_COLUMNS

EligibleRule = Callable[[str], Column]

# Named visit-eligibility rules: the paid-medium list and "anything but organic".
ELIGIBILITY_RULES: dict[str, EligibleRule] = {
    "paid": is_paid,
    "not_organic": is_not_organic,
}


def project_utm(visits: DataFrame) -> DataFrame:
    """Rename the visit's source, medium and campaign to their utm_* names."""
    return visits.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def last_visit_per_visitor(sessions: DataFrame, eligible: EligibleRule = is_paid) -> DataFrame:
    """Each visitor's latest eligible visit (NULL visitor_id is one visitor).

    A NULL visit_date counts as the latest; ties go to the smallest
    (source, medium, campaign) with NULLs last.
    """
    visits = sessions.filter(eligible("medium"))
    picked = pick_first(
        visits,
        ["visitor_id"],
        latest_visit_key(),
        ["visit_date", "source", "medium", "campaign"],
    )
    return project_utm(picked)


def first_visit_per_visitor(sessions: DataFrame, eligible: EligibleRule = is_paid) -> DataFrame:
    """Each non-NULL visitor's earliest eligible visit with a known date."""
    visits = sessions.filter(
        eligible("medium") & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()
    )
    picked = pick_first(
        visits,
        ["visitor_id"],
        earliest_visit_key(),
        ["visit_date", "source", "medium", "campaign"],
    )
    return project_utm(picked)


def _lead_side(leads: DataFrame) -> DataFrame:
    return leads.filter(F.col("visitor_id").isNotNull()).select(
        F.col("visitor_id").alias("lead_visitor_id"), *LEAD_COLUMNS
    )


def join_later_leads(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Left join of one visit per visitor to that visitor's leads created at or after it."""
    lead_side = _lead_side(leads)
    joined = visits.join(
        lead_side,
        (visits["visitor_id"] == lead_side["lead_visitor_id"])
        & (visits["visit_date"] <= lead_side["created_at"]),
        "left",
    )
    return joined.select(*VISIT_COLUMNS, *LEAD_COLUMNS)


def keep_earliest_lead(attributed: DataFrame) -> DataFrame:
    """Collapse visit x lead rows to one row per visit with its earliest lead.

    The grouping keys contain visitor_id, so when the join below is a
    sort-merge join its partitioning is reused and no new shuffle is added.
    """
    return pick_first(attributed, VISIT_COLUMNS, earliest_lead_key(), LEAD_COLUMNS).select(
        *ATTRIBUTION_COLUMNS
    )


def attribute_all_leads(
    sessions: DataFrame, leads: DataFrame, eligible: EligibleRule = is_paid
) -> DataFrame:
    """Last-click attribution keeping every qualifying lead (or one NULL-lead row)."""
    return join_later_leads(last_visit_per_visitor(sessions, eligible), leads)


def attribute_one_lead(
    sessions: DataFrame, leads: DataFrame, eligible: EligibleRule = is_paid
) -> DataFrame:
    """Last-click attribution with at most one lead: the earliest qualifying one."""
    return keep_earliest_lead(attribute_all_leads(sessions, leads, eligible))


def attribute_first_touch(sessions: DataFrame, leads: DataFrame, eligible: EligibleRule = is_paid) -> DataFrame:
    """First-click alternative: earliest eligible visit and its earliest later lead."""
    return keep_earliest_lead(join_later_leads(first_visit_per_visitor(sessions, eligible), leads))
