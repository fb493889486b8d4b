"""Mixing sources to target weights by cube-method balanced sampling.

Every source gets a target number of words.  Target over source size says how
often each of its documents should occur: the whole part are full copies, the
fraction is the chance of one more.  The cube method settles these chances to 0
or 1 while it keeps two totals of the source, its documents and its words: it
moves the chances of three documents at a time along the one direction that
changes neither total, until one of them is settled.  Only a few chances per
group stay open; they are balanced again per source.  For the last two there is no
such direction.  They are set, and at most two other decisions changed, so that the
source comes nearest to its target.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.llm import documents
from adcredit.sources.sinks import checkpoint_dir

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
GROUP_ROWS = 5000
# About so many settled documents of a source take part in its last step, or all if it has fewer.
LAST_STEP_ROWS = 500
_EPS = 1e-9


def words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{documents.WHITE}]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, n_docs, target)`` per source of ``sized(source, size)``.

    Sources in code-point order, NULL last, take the weights in turn and share
    the sum of all sizes by weight.  A target stops at ``most_repeats`` times its
    source's size; what is over goes to the others by weight.
    """
    everything = Window.partitionBy()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    weighed = sources.withColumns(
        {"weight": F.element_at(F.array(*map(F.lit, weights)), turn), "most": F.col("source_size") * most_repeats}
    )
    # Filled in order of most/weight: a source is full if an even share by weight
    # of what the sources before it leave would be more than it can take.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = (F.sum("source_size").over(everything) - before) / left
    return (
        weighed.withColumn("share", share)
        .withColumn("open_share", F.when(F.col("most") / F.col("weight") > F.col("share"), F.col("share")))
        .withColumn("level", F.max("open_share").over(everything))
        .select(
            "source",
            "source_size",
            "n_docs",
            F.coalesce(F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")), F.lit(0.0)).alias("target"),
        )
    )


def balance(sizes: list[float], chances: list[float], seed: int) -> list[float]:
    """Moves the chances towards 0 and 1, keeping their sum and their sum weighted by size.

    At most two stay in between.  Each chance is kept on average over seeds.
    """
    rng, out, open_ = random.Random(seed), list(chances), []
    for i, chance in enumerate(chances):
        if not _EPS < chance < 1 - _EPS:
            out[i] = round(chance)
            continue
        open_.append(i)
        if len(open_) == 3:
            a, b, c = (sizes[j] for j in open_)
            direction = (c - b, a - c, b - a) if a != b or b != c else (1.0, -1.0, 0.0)
            steps = [(out[j], d) for j, d in zip(open_, direction) if d]
            up = min((1 - p) / d if d > 0 else p / -d for p, d in steps)
            down = min(p / d if d > 0 else (1 - p) / -d for p, d in steps)
            step = up if rng.random() * (up + down) < down else -down
            for j, d in zip(open_, direction):
                moved = out[j] + step * d
                out[j] = 0.0 if moved < _EPS else 1.0 if moved > 1 - _EPS else moved
            open_ = [j for j in open_ if 0 < out[j] < 1]
    return out


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Settles the last open chances (two at most), then changes up to two decisions, whatever comes nearest to the sum wanted.

    That sum is what the chances stand for: each size times its chance.
    """
    open_, chances = np.flatnonzero((chances > 0) & (chances < 1)), chances.copy()
    wanted = float(sizes[open_] @ chances[open_])
    ways = [[float(way >> k & 1) for k in range(len(open_))] for way in range(2 ** len(open_))]
    chances[open_] = min(ways, key=lambda way: abs(wanted - sizes[open_] @ way))
    missing = wanted - float(sizes[open_] @ chances[open_])

    # What changing a decision adds; changing none, as the first entry, adds nothing.
    changes = np.append(0.0, np.where(chances > 0, -sizes, sizes))
    changes = changes[np.append(True, sizes > 0)]
    order = changes.argsort(kind="stable")
    places = np.append(-1, np.flatnonzero(sizes > 0))[order]
    ranked = changes[order]
    at = ranked.searchsorted(missing - ranked)
    best = (abs(missing), -1, -1)
    for near in (at - 1, at, at + 1):
        near = near.clip(0, len(ranked) - 1)
        misses = np.where(places[near] == places, np.inf, abs(missing - ranked - ranked[near]))
        i = int(misses.argmin())
        best = min(best, (float(misses[i]), int(places[i]), int(places[near[i]])))
    for place in best[1:]:
        if place >= 0:
            chances[place] = 1 - chances[place]
    return chances


def _balancer(last: bool):
    def of(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents first, so that those left open are small ones.
        rows = rows.sort_values(["size", "order", "id"], ascending=[False, True, True], kind="stable")
        sizes = rows["size"].to_numpy(np.float64).tolist()
        chances = balance(sizes, rows["chance"].tolist(), hash(tuple(int(k) for k in key)))
        return rows.assign(chance=land(np.array(sizes), np.array(chances)) if last else chances)

    return of


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """``(id_col, size, source_size, target, copies)`` for every row of ``docs``.

    ``copies`` says how often the mix takes the document, 0 to ``most_repeats``.
    A NULL source is a source of its own; documents without words are never
    taken.  Reruns agree: chance comes from hashes of the ids.  Repeated rows are
    drawn one by one.  Other columns of ``docs`` are not read.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words(F.col(text_col)).alias("size"))
    targets = source_targets(sized, weights, most_repeats).withColumn("number", F.xxhash64("source"))
    per_doc = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Groups grow with the root of the source, and so does what they leave open.
    groups = F.greatest(F.lit(1), F.least(F.col("n_docs") / GROUP_ROWS, F.sqrt("n_docs"))).cast("long")
    drawn = (
        sized.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("id", "size", "source_size", "target", "number", per_doc.alias("times"), groups.alias("groups"), "n_docs")
        .withColumns({"order": F.xxhash64("id", F.lit("order")), "part": F.pmod(F.xxhash64("id"), F.col("groups"))})
        .withColumn("whole", F.when(F.col("size") > 0, F.floor(F.col("times") + _EPS)).otherwise(0))
        .withColumn("chance", F.when(F.col("size") > 0, F.greatest(F.col("times") - F.col("whole"), F.lit(0.0))).otherwise(0.0))
        .withColumn("movable", (F.col("chance") > 0) & (F.pmod(F.xxhash64("id", F.lit("last")), F.col("n_docs")) < LAST_STEP_ROWS))
        .drop("times", "groups", "n_docs")
    )
    checkpoint_dir(docs.sparkSession)
    first = drawn.groupBy("number", "part").applyInPandas(_balancer(last=False), drawn.schema).checkpoint()
    settled = F.col("chance").isin(0.0, 1.0) & ~F.col("movable")
    landed = first.where(~settled).groupBy("number").applyInPandas(_balancer(last=True), drawn.schema)
    return (
        first.where(settled)
        .unionByName(landed)
        .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))
    )


def document_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each of all ``documents``, with sources weighted 5, 2, 1 in turn."""
    return mix_sources(documents.read(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
