"""Business rules as column predicates.

The reports do not agree on what a paid visit or a purchase is; each rule is
kept as its own named predicate and reports take the rule as a parameter.
Text is compared exactly as stored: no trimming and no case folding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# utm_medium values that mark a paid visit.
PAID_MEDIUMS = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")

# The medium of unpaid search traffic, excluded by the not-organic rule.
ORGANIC_MEDIUM = "organic"

# CRM closing reasons: "successful sale" and "successfully completed".
SALE_REASON = "Успешная продажа"
DONE_REASON = "Успешно реализовано"

# CRM status of a won lead.
WON_STATUS = 142


def is_paid(medium: Column | str = "medium", mediums=PAID_MEDIUMS) -> Column:
    """Medium exactly one of the paid mediums (NULL is not paid)."""
    return F.col(medium).isin(*mediums) if isinstance(medium, str) else medium.isin(*mediums)


def is_not_organic(medium: Column | str = "medium") -> Column:
    """Medium present and not exactly 'organic' ('' and 'Organic' count)."""
    c = F.col(medium) if isinstance(medium, str) else medium
    return c.isNotNull() & (c != F.lit(ORGANIC_MEDIUM))


def _reason(reason) -> Column:
    return F.col(reason) if isinstance(reason, str) else reason


def sale_or_won(reason="closing_reason", status="status_id") -> Column:
    """Purchase: reason 'successful sale' or status 142 (campaign reports)."""
    return F.coalesce(
        (_reason(reason) == F.lit(SALE_REASON)) | (_reason(status) == F.lit(WON_STATUS)),
        F.lit(False),
    )


def done_or_won(reason="closing_reason", status="status_id") -> Column:
    """Purchase: reason 'successfully completed' or status 142 (lead conversion)."""
    return F.coalesce(
        (_reason(reason) == F.lit(DONE_REASON)) | (_reason(status) == F.lit(WON_STATUS)),
        F.lit(False),
    )


def sale_only(reason="closing_reason", status="status_id") -> Column:
    """Purchase: reason 'successful sale' alone (dashboard ROI reports)."""
    return F.coalesce(_reason(reason) == F.lit(SALE_REASON), F.lit(False))


PURCHASE_RULES = {
    "sale_or_142": sale_or_won,
    "done_or_142": done_or_won,
    "sale_only": sale_only,
}
