"""Exact duplicate documents by progressive refinement.

Texts are compared without their ASCII white space.  Every text is first known
only by its length, then by a hash of its first characters.  Only texts that
still share both with another one have their full content read again and hashed.
Most documents drop out early and cost one narrow row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import documents
from adcredit.llm.documents import broadcast_up_to
from adcredit.sources.sinks import checkpoint_dir

PREFIX_CHARS = 64

# Up to this many surviving lengths, (length, prefix) keys or groups, about 100
# bytes each at most, are sent to every executor; beyond it the rows are shuffled
# to them instead.
BROADCAST_KEYS = 500_000


def without_white_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; NULL as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), " \t\n\x0b\x0c\r", F.coalesce(text, F.lit("")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, keep_id, group_size, kept)`` for every row of ``docs``.

    Texts are equal when they match after white space is deleted; NULL, empty
    and all-blank texts are equal.  Of equal texts the longest original (in code
    points) stays, then the smallest id.  Rows that repeat an id and its text
    share the id's fate and count in ``group_size``.  Other columns of ``docs``
    are not read.
    """
    checkpoint_dir(docs.sparkSession)
    content = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.char_length(text_col), F.lit(0)).alias("n_chars"),
        without_white_space(F.col(text_col)).alias("content"),
    )
    keyed = content.withColumns(
        {"length": F.char_length("content"), "prefix": F.xxhash64(F.substring("content", 1, PREFIX_CHARS))}
    )
    narrow = keyed.drop("content").checkpoint()

    # Sent to the rows where possible: many texts may share one length.
    lengths = broadcast_up_to(narrow.groupBy("length").count().where("count > 1").select("length").checkpoint(), BROADCAST_KEYS)
    prefixes = (
        narrow.join(lengths, "length", "left_semi")
        .groupBy("length", "prefix")
        .count()
        .where("count > 1")
        .select("length", "prefix")
        .checkpoint()
    )
    prefixes = broadcast_up_to(prefixes, BROADCAST_KEYS)

    read_again = (
        keyed.join(prefixes, ["length", "prefix"], "left_semi")
        .select("id", "n_chars", F.unhex(F.sha2("content", 256)).alias("digest"))
        .checkpoint()
    )
    groups = read_again.groupBy("digest").agg(
        F.min(F.struct((-F.col("n_chars")).alias("longest"), "id"))["id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = broadcast_up_to(groups.checkpoint(), BROADCAST_KEYS)
    compared = read_again.join(groups, "digest").select("id", "keep_id", "group_size")
    alone = narrow.join(prefixes, ["length", "prefix"], "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    return compared.unionByName(alone).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups of the whole ``documents`` table, with the SHA-256 of each text without white space."""
    docs = documents.read(spark, tables_dir)
    digests = docs.select("doc_id", F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first(doc_id) OVER w AS kept, text_sha256
FROM t
WINDOW w AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""
