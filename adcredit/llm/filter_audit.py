"""What each filter of a corpus removes, in every order in which the filters could run.

A document's failures make one mask, and all that matters about a part of the
corpus is how many documents have each mask.  These counts form a decision
diagram with one level for each filter; its branches carry counts, and branches
without documents are left out.  The path on which every filter is passed tells
what each step removes and leaves.  Swapping two neighbouring levels gives the
diagram of another order, and such swaps lead through all orders one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import documents
from adcredit.sources.sinks import checkpoint_dir

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKUP_SIGNS = "[#$%&*|]"


class Node(NamedTuple):
    """A level's choice: what passes the filter, what fails it, and the counts of both together."""

    passed: Node | None
    failed: Node | None
    totals: tuple[int, ...]


def _node(passed: Node | None, failed: Node | None) -> Node | None:
    if passed and failed:
        return Node(passed, failed, tuple(map(sum, zip(passed.totals, failed.totals))))
    below = passed or failed
    return below and Node(passed, failed, below.totals)


def diagram(counts: dict[int, tuple[int, ...]], filters: int) -> Node | None:
    """The diagram of ``counts`` by mask; the mask's lowest bit is the first filter, set where it fails."""
    if not counts:
        return None
    if not filters:
        return Node(None, None, counts[0])
    passed = {mask >> 1: n for mask, n in counts.items() if not mask & 1}
    failed = {mask >> 1: n for mask, n in counts.items() if mask & 1}
    return _node(diagram(passed, filters - 1), diagram(failed, filters - 1))


def swap_levels(node: Node | None, level: int) -> Node | None:
    """The same counts with the filters of ``level`` and the next level in each other's place."""
    if node is None:
        return None
    if level:
        return node._replace(passed=swap_levels(node.passed, level - 1), failed=swap_levels(node.failed, level - 1))
    (pp, pf), (fp, ff) = (branch[:2] if branch else (None, None) for branch in node[:2])
    return _node(_node(pp, fp), _node(pf, ff))


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places whose swaps with the next place lead through all orders of ``n`` things, each met once."""
    if n < 2:
        return
    leftwards = True
    for inner in [*neighbour_swaps(n - 1), None]:
        # The last thing wanders through the others; at each end, they change their own order by one swap.
        yield from range(n - 2, -1, -1) if leftwards else range(n - 1)
        if inner is not None:
            yield inner + leftwards
        leftwards = not leftwards


def all_orders(counts: dict[int, tuple[int, ...]], filters: int) -> Iterator[tuple[tuple[int, ...], list[tuple], list[tuple]]]:
    """Each order of the filters with the counts that its steps keep and remove."""
    order, root = list(range(filters)), diagram(counts, filters)
    none = (0,) * len(next(iter(counts.values())))
    for swap in [None, *neighbour_swaps(filters)]:
        if swap is not None:
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
            root = swap_levels(root, swap)
        node, kept, removed = root, [], []
        for _ in order:
            passed, failed = node[:2] if node else (None, None)
            kept.append(passed.totals if passed else none)
            removed.append(failed.totals if failed else none)
            node = passed
        yield tuple(order), kept, removed


def audit_filters(docs: DataFrame, part: Column, failures: dict[str, Column], tallies: dict[str, Column]) -> DataFrame:
    """One row per part of ``docs``, order of the filters and step.

    ``failures`` says by filter name which rows fail it; NULL passes.  Columns:
    ``part``; ``filters``, the names in order; ``step`` from 1, whose filter is the
    one at that place; ``kept``, the rows left after it; ``removed``, those it takes
    out; ``redundant``, those it would take out had an earlier step not done so;
    ``unique_fails``, those that fail no other filter; ``shapley``, what the filter
    removes summed over all orders; and for each name in ``tallies`` a column
    ``<name>_lost``, the removed rows for which that condition holds.

    Only the counts by part and mask leave the scan, at most ``2**filters`` rows a
    part.  There are ``filters!`` orders, so this suits up to about seven filters.
    An empty table has no parts.
    """
    names = list(failures)
    bits = [F.when(F.coalesce(fails, F.lit(False)), 1 << i).otherwise(0) for i, fails in enumerate(failures.values())]
    masks = (
        docs.select(part.alias("part"), reduce(Column.bitwiseOR, bits).alias("mask"), *(c.alias(f"{t}_lost") for t, c in tallies.items()))
        .groupBy("part", "mask")
        .agg(F.count("*").alias("removed"), *(F.count_if(f"{t}_lost").alias(f"{t}_lost") for t in tallies))
    )
    counted = masks.columns[2:]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {mask: tuple(n) for mask, *n in rows[["mask", *counted]].itertuples(index=False)}
        orders = list(all_orders(counts, len(names)))
        first, last, total = {}, {}, dict.fromkeys(range(len(names)), 0)
        for order, _, removed in orders:
            first[order[0]], last[order[-1]] = removed[0][0], removed[-1][0]
            for f, n in zip(order, removed):
                total[f] += n[0]
        return pd.DataFrame(
            [
                (rows["part"].iloc[0], [names[f] for f in order], i + 1, kept[i][0], first[f] - removed[i][0], last[f], total[f], *removed[i])
                for order, kept, removed in orders
                for i, f in enumerate(order)
            ],
            columns=["part", "filters", "step", "kept", "redundant", "unique_fails", "shapley", *counted],
        )

    return masks.groupBy("part").applyInPandas(
        audit,
        f"part {masks.schema['part'].dataType.simpleString()}, filters array<string>, step int, kept long, redundant long, "
        f"unique_fails long, shapley long, {', '.join(f'{c} long' for c in counted)}",
    )


def text_faults(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and the faults ``short, repetitive, shouting, markup, copy`` of each row; NULL text is empty.

    A copy has the text of a row with a smaller id.  Rows that share id and text
    are no copies of each other, and a row without an id is never one.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"[{documents.WHITE}]+"), "")
    narrow = docs.select(
        "doc_id",
        "source",
        (F.size(words) < MIN_WORDS).alias("short"),
        (100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words)).alias("repetitive"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.char_length(text)).alias("shouting"),
        text.rlike(MARKUP_SIGNS).alias("markup"),
        F.xxhash64(text).alias("hash1"),
        F.xxhash64(F.lit(1), text).alias("hash2"),
    ).checkpoint()
    # Joined by id as well, so the rows of a text that very many share are spread out.
    firsts = narrow.groupBy("hash1", "hash2").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return narrow.join(firsts, ["doc_id", "hash1", "hash2"], "left").withColumn("copy", copy).drop("hash1", "hash2", "is_first")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five common filters on all ``documents``: what each removes per source, and how much labelled good or toxic text.

    A: few words, B: few distinct words, C: many capitals, D: signs of markup,
    E: a copy of a document with a smaller id.
    """
    labels = (
        documents.read(spark, tables_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    )
    rows = text_faults(documents.read(spark, tables_dir)).join(labels, "doc_id", "left")
    failures = dict(zip("ABCDE", map(F.col, ["short", "repetitive", "shouting", "markup", "copy"])))
    tallies = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    return audit_filters(rows, F.coalesce("source", F.lit("")), failures, tallies).select(
        "part",
        F.array_join("filters", "").alias("filter_order"),
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )
