"""Connected components of an edge table, by alternating star contraction.

Every pass rewires each node's neighbours to the smallest node that it can see
(first the larger neighbours, then the smaller ones), so a component shrinks to
a star around its smallest node in about log(n) passes, long chains included.
Both steps are a ``min`` aggregate and an equi-join: the aggregate combines on
the map side and the join can be split when one node has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.sources.sinks import checkpoint_dir


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """One row ``(node, component)`` per node of ``edges``; component is the smallest node reachable.

    Direction, repeated edges and self-loops do not matter.  Rows with a NULL
    end are ignored.  A node that occurs only in self-loops is left out, like
    any node without edges: its component is itself.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    links = (
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _digest(links)) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def _digest(links: DataFrame) -> tuple:
    """Count and order-free hash of the links; equal before and after a pass at the fixed point."""
    h = F.xxhash64("u", "v")
    return tuple(links.agg(F.count("*"), F.bit_xor(h), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF)))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.withColumnRenamed("m", "v")).distinct()
