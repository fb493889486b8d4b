"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint is the majority vote, bit by bit, of the hashes
of its word shingles.  Two fingerprints that differ in at most ``max_bits`` bits
split into segments of which at least one differs in at most
``max_bits // segments`` bits.  So each distinct fingerprint is stored once per
segment, and looks up every value in a small Hamming ball around its own segment
values; the matches are then compared over all 64 bits.

Only distinct fingerprints take part in the search, so a group of thousands of
copies costs as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import documents
from adcredit.operators.components import connected_components
from adcredit.sources.sinks import checkpoint_dir

BITS = 64
SEED = 42

# Shingles whose bits are counted at once: bounds memory for very long texts.
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, as an unsigned 64-bit integer; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if n > 1 or len(words) == shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, _BLOCK):
        block = hashes[start : start + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id_col, fp)`` per row, the fingerprint as a signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col), of(F.col(text_col)).alias("fp"))


def near_pairs(distinct_fps: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct values of ``fp`` that differ in at most ``max_bits`` bits; each pair once or more."""
    segments = max_bits // 2 + 1  # so that no segment needs a ball of radius over 1
    cuts = [BITS * i // segments for i in range(segments + 1)]
    radius = max_bits // segments
    table, probes = [], []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        mask = (1 << (high - low)) - 1
        value = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit(mask if high - low < BITS else -1))
        table.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
        # Of two values at distance r, either can look up the other; the one with
        # the flipped bits unset does, when they are unset in it together, else both do.
        for r in range(radius + 1):
            for flips in combinations(range(high - low), r):
                flip = sum(1 << bit for bit in flips)
                flip = flip - (1 << BITS) if flip >= 1 << (BITS - 1) else flip
                unset = value.bitwiseAND(F.lit(flip)) == 0 if r == 1 else F.lit(True)
                probes.append(F.when(unset, F.struct(F.lit(i).alias("segment"), value.bitwiseXOR(F.lit(flip)).alias("value"))))
    stored = distinct_fps.select(F.col("fp").alias("b"), F.explode(F.array(*table)).alias("key"))
    asked = distinct_fps.select(F.col("fp").alias("a"), F.explode(F.array_compact(F.array(*probes))).alias("key"))
    return (
        asked.select("a", "key.*")
        .join(stored.select("b", "key.*"), ["segment", "value"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the row's own id included.  Letter case (A-Z)
    and kind of white space do not matter.  A text that is NULL or has no words
    has fingerprint zero and is linked like any other; one with fewer words than
    a shingle is hashed whole.  Repeated rows get equal results.  A NULL id is
    never anyone's ``component_id`` unless all ids of the group are NULL.  Other
    columns of ``docs`` are not read.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    classes = prints.groupBy("fp").agg(F.min(id_col).alias("first_id")).checkpoint()
    groups = connected_components(near_pairs(classes.select("fp"), max_bits), "a", "b")
    labelled = classes.join(groups, classes["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(by_fp, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash groups of the whole ``documents`` table: three-word shingles, at most three differing bits."""
    return near_duplicates(documents.read(spark, tables_dir), shingle_words=3, max_bits=3)
