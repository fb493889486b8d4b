"""Multi-touch credit: split each lead over the paid visits before it.

A lead's touches are its visitor's paid visits within a lookback window
ending at the lead.  This is a range join on time; it is run as an equi-join
on (visitor, calendar day) against the lead repeated once per day of its
window, followed by the exact time test.  The day key spreads a crawler's
visits over many join keys instead of one, and AQE can split what remains.

Credit needs no pairs at all.  :func:`windowed_touch_counts` gets each lead's number
of touches and their summed half-life weights from running sums over the visits,
and :func:`credit_touches` gets each touch's share of the leads after it from
running sums over the leads.  :func:`lead_touches` still lists the pairs
themselves, for auditing the touches of given leads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.dates import epoch_micros
from adcredit.functions.rules import is_paid, sale_or_won
from adcredit.operators.sequences import HOUR_MICROS
from adcredit.operators.spend import UTM
from adcredit.sources.sinks import checkpoint_dir

DAY_MICROS = 86_400_000_000


def lead_touches(sessions: DataFrame, leads: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Every (lead, paid visit) pair with created_at - lookback <= visit_date <= created_at.

    ``leads`` has one row per lead with lead_id, visitor_id, created_at and
    its measures.  Repeated visit rows are separate touches.
    """
    lookback = F.expr(f"INTERVAL {lookback_days} DAYS")
    days = leads.filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()).withColumn(
        "touch_day",
        F.explode(
            F.sequence(F.to_date(F.col("created_at") - lookback), F.to_date("created_at"))
        ),
    )
    visits = sessions.filter(
        is_paid() & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()
    ).select(
        F.col("visitor_id").alias("t_visitor"),
        F.to_date("visit_date").alias("t_day"),
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )
    joined = days.join(
        visits,
        (days["visitor_id"] == visits["t_visitor"])
        & (days["touch_day"] == visits["t_day"])
        & (visits["visit_date"] >= days["created_at"] - lookback)
        & (visits["visit_date"] <= days["created_at"]),
    )
    return joined.drop("t_visitor", "t_day", "touch_day")


def paid_visits(sessions: DataFrame) -> DataFrame:
    """Paid visits with known visitor and time: ``visitor_id``, the UTM triple and ``at`` in microseconds."""
    known = sessions.filter(is_paid() & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    tags = [F.col(c).alias(u) for c, u in zip(("source", "medium", "campaign"), UTM)]
    return known.select("visitor_id", *tags, epoch_micros("visit_date").alias("at"))


def window_sums(
    events: DataFrame,
    asking: DataFrame,
    keys: list[str],
    sums: list[str],
    decaying: list[str],
    lookback_days: int,
    half_life_days: float,
) -> DataFrame:
    """Two rows per row of ``asking``; together they sum its ``events`` with at - lookback <= event's at <= at.

    Events and asking rows meet on ``keys`` (never NULL) and have a time ``at`` in
    microseconds.  ``sums`` and ``decaying`` name value columns of the events;
    the latter count 2 ** (-age / half_life) of their value.

    Time is cut into blocks as long as the lookback.  A window is the end of one
    block and the start of the next, one row for each, so nothing is ever
    subtracted and sums without events are exactly 0.  Running sums come from
    windows inside (keys, hour), plus the block's other hours, so a task holds
    at most one hour of one key's rows, and rows grow with events plus asking rows.
    """
    span, half_life = lookback_days * DAY_MICROS, half_life_days * DAY_MICROS
    values = [*sums, *decaying]
    hour = F.floor(F.col("at") / F.lit(HOUR_MICROS))
    block = F.floor(F.col("hour") / F.lit(24 * lookback_days))

    growth = F.pow(F.lit(2.0), F.pmod("at", F.lit(span)) / F.lit(half_life))
    added = events.select(*keys, "at", *sums, *[(F.col(c) * growth).alias(c) for c in decaying])
    ends = F.array(
        F.struct(F.col("at").alias("at"), F.lit(True).alias("up_to")),
        F.struct((F.col("at") - F.lit(span)).alias("at"), F.lit(False).alias("up_to")),
    )
    probes = asking.select(*keys, F.struct(*asking.columns).alias("asking"), F.explode(ends).alias("end"))
    rows = added.unionByName(probes.select(*keys, "asking", "end.*"), allowMissingColumns=True).withColumn("hour", hour)

    # Rows of the same instant are in each other's sums, in either direction.
    in_hour = Window.partitionBy(*keys, "hour")
    inside = rows.select(
        *keys,
        "hour",
        "asking",
        "up_to",
        *[
            F.when(F.col("up_to"), F.sum(c).over(in_hour.orderBy("at")))
            .otherwise(F.sum(c).over(in_hour.orderBy(F.desc("at"))))
            .alias(c)
            for c in values
        ],
    ).where("asking IS NOT NULL")
    in_block = Window.partitionBy(*keys, "block")
    before = in_block.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    after = in_block.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    around = (
        rows.groupBy(*keys, "hour")
        .agg(*[F.sum(c).alias(c) for c in values])
        .withColumn("block", block)
        .select(
            *keys,
            "hour",
            *[F.sum(c).over(before).alias(f"{c}_before") for c in values],
            *[F.sum(c).over(after).alias(f"{c}_after") for c in values],
        )
    )
    decay = F.pow(F.lit(2.0), (block * F.lit(span) - F.col("asking.at")) / F.lit(half_life))

    def total(c: str) -> Column:
        rest = F.when(F.col("up_to"), F.col(f"{c}_before")).otherwise(F.col(f"{c}_after"))
        return F.coalesce(c, F.lit(0)) + F.coalesce(rest, F.lit(0))

    return inside.join(around, [*keys, "hour"]).select(
        "asking.*", *[total(c).alias(c) for c in sums], *[(total(c) * decay).alias(c) for c in decaying]
    )


def windowed_touch_counts(
    sessions: DataFrame,
    leads: DataFrame,
    lookback_days: int = 30,
    half_life_days: float = 7.0,
    by: tuple[str, ...] = tuple(UTM),
) -> DataFrame:
    """Per lead and ``by``: the visitor's paid visits with created_at - lookback <= visit_date <= created_at.

    The same touches as :func:`lead_touches`, summarised without pairing a
    lead with each visit.  ``by`` is the UTM triple or a part of it; a visitor
    with many leads and many triples has a row for each pair of them.  With an
    empty ``by`` there is one row per lead.

    Returns the lead's columns, ``by``, ``touches`` (> 0) and ``decayed``, the sum of
    2 ** (-(created_at - visit_date) / half_life) over the same touches.
    """
    visits = paid_visits(sessions).withColumns({"touches": F.lit(1), "decayed": F.lit(1.0)})
    asking = leads.filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
    asking = asking.drop(*by).withColumn("at", epoch_micros("created_at"))
    keys = ["visitor_id"]
    if by:
        keys.append("tags")
        visits = visits.withColumn("tags", F.to_json(F.struct(*by)))
        asking = asking.join(visits.select(*keys, *by).distinct(), "visitor_id")
    found = window_sums(visits, asking, keys, ["touches"], ["decayed"], lookback_days, half_life_days)
    per_lead = [c for c in asking.columns if c not in ("at", "tags")]
    return (
        found.groupBy(*per_lead)
        .agg(F.sum("touches").alias("touches"), F.sum("decayed").alias("decayed"))
        .filter(F.col("touches") > 0)
    )


def credit_touches(
    sessions: DataFrame, counts: DataFrame, weight: str, lookback_days: int = 30, half_life_days: float = 7.0
) -> DataFrame:
    """Sum each lead's unit, amount and purchase flag over UTM triples by weight share.

    ``counts`` has one row per lead, from :func:`windowed_touch_counts` with the same
    lookback and half-life.  ``weight`` is ``touches`` for equal shares or ``decayed``
    for shares that halve with every half-life.  A touch gets its share of every
    lead up to ``lookback_days`` after it: the same sums as for a lead's touches, with
    time running backwards.  So leads never meet the triples of their visitor.
    """
    checkpoint_dir(sessions.sparkSession)
    parts = {"credited_leads": F.lit(1.0), "credited_revenue": F.col("amount_value"), "credited_purchases": F.col("purchase_value")}
    shares = counts.select(
        "visitor_id", (-epoch_micros("created_at")).alias("at"), *[(v / F.col(weight)).alias(c) for c, v in parts.items()]
    ).checkpoint()
    touches = paid_visits(sessions).withColumn("at", -F.col("at"))
    kinds = ([], [*parts]) if weight == "decayed" else ([*parts], [])
    credited = window_sums(shares, touches, ["visitor_id"], *kinds, lookback_days, half_life_days)
    return credited.groupBy(*UTM).agg(*[F.sum(c).alias(c) for c in parts]).filter(F.col("credited_leads") > 0)


def lead_values(leads: DataFrame, won: Callable[..., Column] = sale_or_won) -> DataFrame:
    """Leads with the values they hand out: their amount (NULL as 0) and purchase flag."""
    return leads.withColumns(
        {
            "amount_value": F.coalesce(F.col("amount"), F.lit(0)).cast("double"),
            "purchase_value": F.when(won(), 1.0).otherwise(0.0),
        }
    )
