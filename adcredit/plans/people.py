"""Visitor ids that belong to one person, found through the leads they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.functions.ordering import latest_visit_key, pick_first
from adcredit.operators.attribution import LEAD_COLUMNS, VISIT_COLUMNS, last_visit_per_visitor
from adcredit.operators.components import connected_components
from adcredit.operators.spend import UTM
from adcredit.plans.leads import source_scope
from adcredit.sources import read_lead_opens, read_leads, read_sessions
from adcredit.sources.sinks import checkpoint_dir, store


def persons(visitors: DataFrame, lead_visitors: DataFrame) -> DataFrame:
    """``(visitor_id, person_id)`` for every distinct non-NULL id of ``visitors``.

    ``lead_visitors`` holds (lead_id, visitor_id) rows; ids seen with one lead
    are one person, also through other ids.  Each id is linked to the smallest
    id of its lead, not to all of them, so a shared computer adds as many links
    as it has leads.
    """
    checkpoint_dir(visitors.sparkSession)
    seen = lead_visitors.where(F.col("lead_id").isNotNull() & F.col("visitor_id").isNotNull())
    smallest = seen.groupBy("lead_id").agg(F.min("visitor_id").alias("first_id"))
    groups = connected_components(seen.join(smallest, "lead_id"), "visitor_id", "first_id")
    ids = visitors.select("visitor_id").where(F.col("visitor_id").isNotNull()).distinct()
    return (
        ids.join(groups, ids["visitor_id"] == groups["node"], "left")
        .select("visitor_id", F.coalesce("component", "visitor_id").alias("person_id"))
        .checkpoint()
    )


def people(visitors: DataFrame, lead_visitors: DataFrame) -> DataFrame:
    """The :func:`persons`, with ``person_visitors``, the number of their ids."""
    found = persons(visitors, lead_visitors)
    sizes = found.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_visitors"))
    return found.join(sizes, "person_id").select("visitor_id", "person_id", "person_visitors")


def people_of(sessions: DataFrame, leads: DataFrame, lead_opens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(visitor_id, person_id)`` of every visitor, and ``(lead_id, person_id)`` of every lead that anyone was seen with."""
    on_leads = leads.select("lead_id", "visitor_id").unionByName(lead_opens.select("lead_id", "visitor_id"))
    visitors = persons(sessions.select("visitor_id").unionByName(on_leads.select("visitor_id")), on_leads)
    # All visitors of a lead are one person, so any of them tells who it is.
    one_visitor = on_leads.dropna().groupBy("lead_id").agg(F.min("visitor_id").alias("visitor_id"))
    return visitors, one_visitor.join(visitors, "visitor_id").select("lead_id", "person_id")


def attribute_people(sessions: DataFrame, leads: DataFrame, lead_opens: DataFrame) -> DataFrame:
    """Each person's last paid visit, from whatever device, with every lead of that person from then on.

    A lead belongs to the person seen with its number, so a row without a visitor
    id can count too.  Without a later lead, the lead columns are NULL.
    """
    visitors, lead_people = people_of(sessions, leads, lead_opens)
    # A visitor's other visits can't be the person's last one.
    last = last_visit_per_visitor(sessions.where(F.col("visitor_id").isNotNull())).join(visitors, "visitor_id")
    order = F.struct(latest_visit_key("visit_date", *UTM).alias("visit"), F.col("visitor_id").alias("id"))
    visits = pick_first(last, ["person_id"], order, VISIT_COLUMNS)
    theirs = leads.join(lead_people, "lead_id").select(
        F.col("person_id").alias("lead_person"), F.col("visitor_id").alias("lead_visitor_id"), *LEAD_COLUMNS
    )
    later = (F.col("person_id") == F.col("lead_person")) & (F.col("created_at") >= F.col("visit_date"))
    return visits.join(theirs, later, "left").select("person_id", *VISIT_COLUMNS, "lead_visitor_id", *LEAD_COLUMNS)


def person_last_paid_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored attribution per person: a click on the phone gets the lead that was left on the laptop."""
    rows = attribute_people(read_sessions(spark, tables_dir), read_leads(spark, tables_dir), read_lead_opens(spark, tables_dir))
    return store(spark, rows, f"person_last_paid_click/src={source_scope(tables_dir)}")


def visitor_identity_stitching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored identity table: the person behind every visitor id of visits, leads and page openings."""
    on_leads = read_leads(spark, tables_dir).select("lead_id", "visitor_id")
    on_leads = on_leads.unionByName(read_lead_opens(spark, tables_dir).select("lead_id", "visitor_id"))
    visitors = read_sessions(spark, tables_dir).select("visitor_id").unionByName(on_leads.select("visitor_id"))
    return store(spark, people(visitors, on_leads), f"visitor_identities/src={source_scope(tables_dir)}")
