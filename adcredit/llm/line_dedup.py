"""Removal of lines that occur before, exactly or with one character changed.

Two lines are within one edit if they become equal when at most one character is
deleted from each, at the same place if from both.  So every line is stored under
the hash of itself and of each variant with one character missing, and lines that
share such a key are near.  The earliest line of a key stands for all of it, which
keeps a key shared by very many lines as cheap as any other.

A line has as many variants as characters.  They are made only for lines that can
have a partner: within one edit, the first or the second half stays as it is, and
lines whose halves occur nowhere else are done after one narrow row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.llm import documents
from adcredit.llm.documents import broadcast_up_to
from adcredit.sources.sinks import checkpoint_dir

SHORTEST = 20

# Up to this many keys or line places are sent to every executor; more are shuffled.
BROADCAST_ROWS = 500_000

# Base of the polynomial hash, odd and so invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def deletion_hashes(line: str) -> np.ndarray:
    """Hashes of the line itself and then of the line without its first, second, ... character."""
    chars = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    chars *= np.uint64(0xD6E8FEB86659FD93)
    chars ^= chars >> np.uint64(32)
    powers = np.full(len(chars), _BASE, np.uint64)
    powers[:1] = 1
    sums = np.concatenate([[np.uint64(0)], (chars * powers.cumprod(dtype=np.uint64)).cumsum(dtype=np.uint64)])
    return np.concatenate([sums[-1:], sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_UNBASE)]).view(np.int64)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            hashes = [deletion_hashes(line) for line in part.column(1).to_pylist()]
            sizes = [len(h) for h in hashes]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                    pa.array(np.concatenate(hashes)),
                    pa.array(np.concatenate([np.arange(-1, n - 1, dtype=np.int32) for n in sizes])),
                ],
                ["place", "variant", "missing"],
            )


def _half_keys(line: Column) -> Column:
    """Hashes of the line's halves, cut as in a pair whose shorter line has this length, or one less."""
    length, keys = F.char_length(line), []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        keys.append(F.xxhash64(shorter, F.lit("first"), F.substring(line, F.lit(1), half)))
        keys.append(F.xxhash64(shorter, F.lit("second"), F.substring(line, length - (shorter - half) + 1, shorter - half)))
    return F.array(*keys)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``(id, text_hash, line)`` of every line that has an earlier one within one edit; lines count from 0.

    Earlier means a smaller id, or an earlier line of the same document; NULL ids
    are the smallest.  Lines of fewer than ``shortest`` characters repeat only equal
    ones: one edit makes another word of them.  Blank lines set paragraphs apart and
    repeat nothing.  Rows that share id and text are one document, so they do not
    repeat each other; those with one id and different texts are told apart by
    ``text_hash``, the XXH64 of the text.
    """
    checkpoint_dir(docs.sparkSession)
    lines = (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(F.split(text_col, "\n")).alias("line", "text"))
        .where(F.col("text").rlike(f"[^{documents.WHITE}]"))
        .select(F.struct("id", "text_hash", "line").alias("place"), "text")
    )
    narrow = lines.select("place", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    near = _near_earlier(lines.where(F.char_length("text") >= shortest))
    firsts = (
        narrow.groupBy("a", "b")
        .agg(F.min("place").alias("first"))
        .join(near.withColumnRenamed("place", "first"), "first", "left")
    )
    return (
        narrow.join(firsts, ["a", "b"])
        .where((F.col("place") != F.col("first")) | F.col("near"))
        .select("place.*")
        .distinct()
    )


def _near_earlier(lines: DataFrame) -> DataFrame:
    """``(place, near)`` of the lines that are the first with their text and have an earlier one within one edit."""
    halves = lines.select("place", F.xxhash64("text").alias("a"), F.explode(_half_keys(F.col("text"))).alias("half"))
    shared = halves.groupBy("half").agg(F.min("a").alias("least"), F.max("a").alias("most")).where("least != most").select("half")
    partnered = (
        halves.join(broadcast_up_to(shared.checkpoint(), BROADCAST_ROWS), "half", "left_semi")
        .groupBy("a")
        .agg(F.min("place").alias("place"))
        .select("place")
    )
    texts = lines.join(broadcast_up_to(partnered.checkpoint(), BROADCAST_ROWS), "place", "left_semi").dropDuplicates(["place"]).checkpoint()

    place = lines.schema["place"].dataType.simpleString()
    variants = texts.mapInArrow(_variants, f"place {place}, variant long, missing int")
    # Lines with the same character missing differ in it alone; a whole line differs from a variant by that character.
    same_missing, same_variant = Window.partitionBy("variant", "missing"), Window.partitionBy("variant")
    is_whole = F.col("missing") < 0
    found = (
        variants.repartition("variant")
        .select(
            "place",
            F.min("place").over(same_missing).alias("same"),
            F.min(F.when(is_whole, F.col("place"))).over(same_variant).alias("whole"),
            F.min(F.when(~is_whole, F.col("place"))).over(same_variant).alias("longer"),
            is_whole.alias("is_whole"),
        )
        .select("place", F.least("same", F.when(F.col("is_whole"), F.col("longer")).otherwise(F.col("whole"))).alias("earlier"))
        .where(F.col("earlier") < F.col("place"))
        .groupBy("place")
        .agg(F.min("earlier").alias("earlier"))
    )
    return (
        found.join(texts, "place")
        .join(texts.select(F.col("place").alias("earlier"), F.col("text").alias("earlier_text")), "earlier")
        .where(F.levenshtein("text", "earlier_text", 1).between(0, 1))
        .select("place", F.lit(True).alias("near"))
        .checkpoint()
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text_col``, and ``n_lines`` and ``n_removed`` added.

    NULL stays NULL, with no lines.  A document whose lines are all repeated is
    left with an empty text.  Columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    repeated = repeated_lines(docs, id_col, text_col, shortest)
    removed = repeated.groupBy("id", "text_hash").agg(F.collect_list("line").alias("lines"))
    # Each row as a whole, so that no column of the documents can clash with those added here.
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rows = docs.select(F.struct(*columns).alias("doc"), F.xxhash64(text_col).alias("hash"))
    text = F.col("doc")[text_col]
    same = rows["doc"][id_col].eqNullSafe(removed["id"]) & (rows["hash"] == removed["text_hash"])
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lines"))
    cleaned = F.when(F.col("lines").isNull(), text).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    return rows.join(removed, same, "left").select(
        *[(cleaned if c == text_col else F.col("doc")[c]).alias(c) for c in columns],
        F.when(text.isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without the lines that an earlier document, or an earlier line, has within one edit."""
    return drop_repeated_lines(documents.read(spark, tables_dir)).select("doc_id", "n_lines", "n_removed", "text")
