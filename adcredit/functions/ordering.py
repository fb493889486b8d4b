"""Ordering keys for "first row per group" picks done as aggregates.

Picking one row per visitor with a window sorts each visitor's rows in one
task, so a crawler holding a tenth of all visits becomes one huge task.  A
``min`` over a struct is an ordinary aggregate instead: Spark reduces it
inside every map task before the shuffle, so a hot key arrives at the
reducer as one row per map task.  The struct starts with an ordering key that
spells out NULL placement, followed by the payload.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adcredit.functions.dates import newest_first


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def asc_nulls_last(*cols) -> list[Column]:
    """Struct fields that sort a column ascending with NULLs after values."""
    out = []
    for i, c in enumerate(cols):
        out.append(_c(c).isNull().alias(f"n{i}"))
        out.append(_c(c).alias(f"v{i}"))
    return out


def latest_visit_key(date="visit_date", source="source", medium="medium", campaign="campaign") -> Column:
    """Latest visit first, a NULL date counting as latest; ties by smallest tags."""
    return F.struct(
        _c(date).isNotNull().alias("has_date"),
        newest_first(date).alias("age"),
        *asc_nulls_last(source, medium, campaign),
    )


def earliest_visit_key(date="visit_date", source="source", medium="medium", campaign="campaign") -> Column:
    """Earliest visit first, NULL dates last; ties by smallest tags."""
    return F.struct(*asc_nulls_last(date, source, medium, campaign))


def earliest_lead_key(
    created="created_at", lead="lead_id", amount="amount", status="status_id", reason="closing_reason"
) -> Column:
    """Earliest lead first; ties by lead_id, amount, status_id, closing_reason, NULLs last."""
    return F.struct(*asc_nulls_last(created, lead, amount, status, reason))


def pick_first(df, keys: list[str], order: Column, payload: list[str]):
    """One row per ``keys``: the payload of the row that sorts first by ``order``."""
    picked = df.groupBy(*keys).agg(
        F.min(F.struct(order.alias("order"), *[_c(p).alias(p) for p in payload])).alias("pick")
    )
    return picked.select(*keys, *[F.col("pick")[p].alias(p) for p in payload])
