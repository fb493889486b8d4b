"""Path-based channel credit: Markov removal effects and Shapley values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.operators.sequences import by_hour

# End states; the leading NUL keeps them apart from any source name.
START, CONVERSION, LOST = "\0start", "\0conversion", "\0lost"

REMOVAL_SCHEMA = "utm_source string, removal_effect double, credited_conversions double"


def touch_transitions(touches: DataFrame, label: str, order: list[str]) -> DataFrame:
    """First-order transition counts ``(src, dst, n)`` over all visitors' paths.

    A path is start -> first -> ... -> last -> conversion or lost, with runs of
    one label collapsed.  ``touches`` has visitor_id, visit_date, converted, the
    order columns and the label (never NULL).  Paths are not built: steps inside
    an hour are counted there, and only the counts and each hour's last label
    are put in order over the visitor.
    """
    in_bucket = Window.partitionBy("visitor_id", "bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    steps = (
        by_hour(touches)
        .select(
            "visitor_id",
            "bucket",
            "converted",
            F.lag(label).over(in_bucket).alias("src"),
            F.col(label).alias("dst"),
            F.lead(label).over(in_bucket).isNull().alias("closes"),
        )
        .where(F.col("src").isNull() | (F.col("src") != F.col("dst")) | F.col("closes"))
        .groupBy("visitor_id", "bucket", "converted", "src", "dst")
        .agg(F.count(F.lit(1)).alias("n"), F.max("closes").alias("closes"))
    )
    visitor = Window.partitionBy("visitor_id")
    earlier = visitor.orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    placed = steps.withColumns(
        {
            "came_from": F.last(F.when(F.col("closes"), F.col("dst")), ignorenulls=True).over(earlier),
            "last_bucket": F.max("bucket").over(visitor),
        }
    )
    src = F.coalesce("src", "came_from", F.lit(START))
    end = F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(LOST))
    moves = F.array(
        F.when(src != F.col("dst"), F.struct(src.alias("src"), F.col("dst").alias("dst"), F.col("n").alias("n"))),
        F.when(
            F.col("closes") & (F.col("bucket") == F.col("last_bucket")),
            F.struct(F.col("dst").alias("src"), end.alias("dst"), F.lit(1).cast("long").alias("n")),
        ),
    )
    return (
        placed.select(F.explode(F.array_compact(moves)).alias("m"))
        .groupBy(F.col("m.src").alias("src"), F.col("m.dst").alias("dst"))
        .agg(F.sum("m.n").alias("n"))
    )


def _conversion_probability(index: dict, prob: np.ndarray, to_conv: np.ndarray, removed: int | None) -> float:
    keep = [i for i in range(len(index)) if i != removed]
    q = prob[np.ix_(keep, keep)]
    r = to_conv[keep]
    a = np.eye(len(keep)) - q
    try:
        x = np.linalg.solve(a, r)
    except np.linalg.LinAlgError:
        x = np.linalg.lstsq(a, r, rcond=None)[0]
    return float(x[keep.index(index[START])])


def removal_effects(transitions: pd.DataFrame) -> pd.DataFrame:
    """Solve the absorbing chain once per removed source.

    ``transitions`` holds the aggregated (src, dst, n) counts: one row per
    pair of states, so at most (sources + 1) x (sources + 2) rows whatever
    the number of visitors.
    """
    transient = [START] + sorted(
        {s for s in transitions["src"] if s != START} | {d for d in transitions["dst"] if d not in (CONVERSION, LOST)}
    )
    index = {s: i for i, s in enumerate(transient)}
    counts = np.zeros((len(transient), len(transient)))
    to_conv = np.zeros(len(transient))
    out_total = np.zeros(len(transient))
    for src, dst, n in transitions[["src", "dst", "n"]].itertuples(index=False):
        i = index[src]
        out_total[i] += n
        if dst == CONVERSION:
            to_conv[i] += n
        elif dst != LOST:
            counts[i, index[dst]] += n
    safe = np.where(out_total > 0, out_total, 1.0)
    prob = counts / safe[:, None]
    conv = to_conv / safe
    base = _conversion_probability(index, prob, conv, None)
    sources = [s for s in transient if s != START]
    effects = []
    for s in sources:
        removed = _conversion_probability(index, prob, conv, index[s])
        effects.append(1.0 - removed / base if base > 0 else 0.0)
    conversions = float(transitions.loc[transitions["dst"] == CONVERSION, "n"].sum())
    total = sum(effects)
    credited = [conversions * e / total if total > 0 else 0.0 for e in effects]
    return pd.DataFrame(
        {"utm_source": sources, "removal_effect": effects, "credited_conversions": credited}
    )


def markov_credit(transitions: DataFrame) -> DataFrame:
    """Removal effect and credited conversions per source from transition counts.

    The solve runs in one Arrow-fed pandas task over the counts, whose number is
    bounded by the square of the number of distinct sources, never by the traffic.
    """
    return transitions.groupBy().applyInPandas(removal_effects, REMOVAL_SCHEMA)


def shapley_credit(coalitions: DataFrame) -> DataFrame:
    """Shapley credit per source from (visitor_id, sources array) coalitions.

    With worth(S) = visitors whose non-empty coalition lies inside S, the
    game is a sum of unanimity games, one per visitor, so the Shapley value
    gives each visitor's unit in equal parts to the members of its coalition.
    Coalitions are grouped first, so each distinct coalition is expanded once.
    """
    per_set = coalitions.filter(F.size("sources") > 0).groupBy("sources").agg(
        F.count(F.lit(1)).alias("visitors")
    )
    members = per_set.select(
        F.explode("sources").alias("utm_source"),
        (F.col("visitors") / F.size("sources")).alias("credit"),
        "visitors",
    )
    return members.groupBy("utm_source").agg(
        F.sum("credit").alias("credited_conversions"),
        F.sum("visitors").alias("touched_visitors"),
    )
