"""The prefix trie of conversations: which ones begin alike, for how long, and what sharing that saves.

A node stands for a sequence of first turns.  Hashes of such sequences make it
possible to find equal ones without comparing texts.  Conversations are first
grouped by blocks of several turns, one narrow row for each block.  Only where a
block has siblings, other blocks after the same turns, is it unknown after which
turn they part; there the turns inside the blocks are grouped as well.  A block
without siblings has the same conversations at each of its turns.

Sums over subtrees need no walk through the trie.  Each node belongs to its
smallest conversation, so the nodes below a node are, conversation by
conversation, those that its members own from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.sources.sinks import checkpoint_dir

BLOCK_TURNS = 4

# Turns that share a number are ordered by role and so many first characters.
_START_CHARS = 32

_HASHES = ["hash1", "hash2"]


class Trie(NamedTuple):
    """``nodes`` and ``ends`` of a trie; ``hash1, hash2`` name a node in both."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, hash1, hash2, n_chars, is_last`` and the hashes of the turns before, for depth 0 and each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(
        "conv_id",
        F.lit(1).alias("begun"),
        "turn",
        role.alias("role"),
        F.substring(text, 1, _START_CHARS).alias("start"),
        F.char_length(text).cast("long").alias("n_chars"),
        F.xxhash64(role, text).alias("own1"),
        F.xxhash64(F.lit(1), role, text).alias("own2"),
    )
    roots = conversations.select("conv_id").union(turns.select("conv_id")).distinct().withColumns({"begun": F.lit(0), "n_chars": F.lit(0).cast("long")})
    in_order = Window.partitionBy("conv_id").orderBy("begun", "turn", "role", "start", "own1", "own2")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def placed(*own: str) -> Column:
        return F.when(F.col("depth") > 0, F.xxhash64("depth", *own)).otherwise(0)

    # Each turn is hashed with its place, so the hashes of a sequence can be combined in one running step.
    return (
        said.unionByName(roots, allowMissingColumns=True)
        .withColumns({"depth": F.row_number().over(in_order).cast("long") - 1, "is_last": F.lead("begun").over(in_order).isNull()})
        .withColumns({"placed1": placed("own1", "own2"), "placed2": placed("own2", "own1")})
        .withColumns({"hash1": F.bit_xor("placed1").over(so_far), "hash2": F.bit_xor("placed2").over(so_far)})
        .select(
            "conv_id",
            "depth",
            *_HASHES,
            *(F.when(F.col("depth") > 0, F.col(f"hash{i}").bitwiseXOR(F.col(f"placed{i}"))).alias(f"before{i}") for i in (1, 2)),
            "n_chars",
            "is_last",
        )
    )


def _shared_prefixes(steps: DataFrame, block_turns: int) -> DataFrame:
    """One row per distinct prefix: ``steps`` columns of its smallest conversation, and ``n_convs``."""
    in_order = Window.partitionBy("conv_id").orderBy("depth")
    block = F.ceil(F.col("depth") / block_turns)
    blocks = (
        steps.where((F.col("depth") % block_turns == 0) | F.col("is_last"))
        .withColumns({f"after{i}": F.lag(f"hash{i}").over(in_order) for i in (1, 2)})
        .groupBy(*_HASHES)
        .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"), *(F.min(c).alias(c) for c in ("after1", "after2", "depth")))
        .checkpoint()
    )
    alone = (
        blocks.groupBy("after1", "after2")
        .agg(F.count("*").alias("siblings"), *(F.min(h).alias(h) for h in _HASHES))
        .where("siblings = 1")
        .select(*_HASHES, F.lit(True).alias("alone"))
    )
    blocks = blocks.join(alone, _HASHES, "left").select("owner", block.alias("block"), "n_convs", F.coalesce("alone", F.lit(False)).alias("alone"))
    inside = steps.drop("is_last").withColumn("block", block)
    inside = inside.join(blocks, inside["conv_id"].eqNullSafe(blocks["owner"]) & (inside["block"] == blocks["block"])).select(
        *inside.drop("block").columns, "n_convs", "alone"
    )
    values = [c for c in inside.columns if c not in (*_HASHES, "n_convs", "alone")]
    parted = inside.where("NOT alone").groupBy(*_HASHES).agg(F.sum("n_convs").alias("n_convs"), *(F.min(c).alias(c) for c in values))
    return inside.where("alone").drop("alone").unionByName(parted)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` (``conv_id``) may name further ones, which have no turns.
    NULL roles and texts count as empty.  Turns without a number come first; those
    that share one are ordered by role and text, and repeated turns stay.  A NULL
    ``conv_id`` is a conversation too.  Without any conversation there is no node,
    else the root, of depth 0, is always there.

    ``nodes``: ``conv_id`` and ``depth`` say where to find the node's turns, in its
    smallest conversation; ``parent_conv_id``, the same for the node above;
    ``n_convs``, conversations that begin so; ``n_children``; ``n_leaves``, nodes
    without children at or below this one; ``saved_chars``, characters that
    storing each of the turns here and below once saves.
    ``ends``: ``conv_id`` of each conversation, with the node that holds all of it.
    """
    checkpoint_dir(turns.sparkSession)
    steps = _prefixes(turns, turns.select("conv_id") if conversations is None else conversations).checkpoint()
    found = _shared_prefixes(steps, block_turns).checkpoint()

    children = found.where("depth > 0").groupBy("before1", "before2").agg(F.count("*").alias("n_children"))
    nodes = (
        found.join(children.withColumnsRenamed({"before1": "hash1", "before2": "hash2"}), _HASHES, "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
        .checkpoint()
    )
    owned = nodes.select(
        F.col("conv_id").alias("owner"),
        F.col("depth").alias("at"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"),
        (F.col("n_children") == 0).cast("long").alias("leaf"),
    )
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = (
        steps.join(owned, F.col("conv_id").eqNullSafe(F.col("owner")) & (F.col("depth") == F.col("at")), "left")
        .select(*_HASHES, F.sum("saved").over(onwards).alias("saved"), F.sum("leaf").over(onwards).alias("leaf"))
        .groupBy(*_HASHES)
        .agg(F.sum("saved").alias("saved_chars"), F.sum("leaf").alias("n_leaves"))
    )
    parents = nodes.select(F.col("hash1").alias("before1"), F.col("hash2").alias("before2"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(
        nodes.join(below, _HASHES)
        .join(parents, ["before1", "before2"], "left")
        .select(*_HASHES, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"),
        steps.where("is_last").select(*_HASHES, "conv_id"),
    )


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], int, int]]:
    """Each node of the batch, sorted by node, with its rows' start and end."""
    keys = np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1)
    begins = (np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()
    for start, end in zip([0, *begins], [*begins, len(keys)]):
        if start < end:
            yield tuple(keys[start].tolist()), start, end


def end_digests(ends: DataFrame) -> DataFrame:
    """``hash1, hash2, ends_sha256``: SHA-256 of the ids, ascending and joined by commas, of the conversations that end in a node.

    Ids are first sorted and joined in pieces by many tasks, whatever node they
    belong to.  Then each node's pieces are hashed as they stream by, so a node may
    hold any number of conversations.  A NULL id is an empty one.
    """
    conv = ends.schema["conv_id"].dataType.simpleString()

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = ["" if i is None else i for i in batch.column(3).to_pylist()]
            runs = list(_runs(batch))
            firsts = batch.select([0, 1, 2]).take(pa.array([start for _, start, _ in runs], pa.int64()))
            joined = pa.array([",".join(ids[start:end]) for _, start, end in runs], pa.string())
            yield pa.RecordBatch.from_arrays([*firsts.columns, joined], [*_HASHES, "conv_id", "ids"])

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            pieces, done = batch.column(2).to_pylist(), []
            for at, start, end in _runs(batch):
                if at == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256()
                digest.update(",".join(pieces[start:end]).encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    return (
        ends.select(*_HASHES, "conv_id", F.col("conv_id").cast("string").alias("ids"))
        .repartitionByRange(*_HASHES, "conv_id")
        .sortWithinPartitions(*_HASHES, "conv_id")
        .mapInArrow(join_ids, f"hash1 long, hash2 long, conv_id {conv}, ids string")
        .repartition(*_HASHES)
        .sortWithinPartitions(*_HASHES, "conv_id")
        .select(*_HASHES, "ids")
        .mapInArrow(hash_ids, "hash1 long, hash2 long, ends_sha256 string")
    )


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], [*_HASHES, "ends_sha256"])
