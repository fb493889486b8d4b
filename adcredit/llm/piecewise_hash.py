"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last seven bytes decides where a text is cut, so a cut
depends on its surroundings only and an edit moves no cuts elsewhere.  Each piece
contributes one character to a signature.  The block size doubles until at most
64 cuts are left; the fingerprint holds the signature at that size and at twice
that size, so texts whose sizes differ by one step can still be compared, by the
edit distance of their signatures.
"""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import documents

ALPHABET = string.ascii_letters + string.digits + "+/"
WINDOW_BYTES = 7
MOST_CUTS = 64

# Odd multipliers of the rolling hash: of its window's bytes, and of the result.
_STEP, _MIX = 0x01000193, 0x9E3779B1

# Bytes whose rolling hash is held at once: bounds memory for very long texts.
_BLOCK = 1 << 20


def _levels(data: np.ndarray) -> np.ndarray:
    """For each byte the number of leading zero bits of its rolling hash: it ends a piece at block sizes up to 2**that."""
    padded = np.concatenate([np.zeros(WINDOW_BYTES - 1, np.uint8), data])
    levels = np.empty(len(data), np.uint8)
    for start in range(0, len(data), _BLOCK):
        size = min(_BLOCK, len(data) - start)
        rolled = np.zeros(size, np.uint32)
        for back in range(WINDOW_BYTES):
            rolled *= np.uint32(_STEP)
            rolled += padded[start + back : start + back + size]
        rolled *= np.uint32(_MIX)
        rolled ^= rolled >> np.uint32(15)
        rolled *= np.uint32(_STEP)
        levels[start : start + size] = 32 - np.frexp(rolled.astype(np.float64))[1]
    return levels


def fingerprint(text: str | None) -> str:
    """``level:signature:signature at twice the block size``; NULL counts as the empty text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    levels = _levels(np.frombuffer(raw, np.uint8))
    at_least = np.bincount(levels, minlength=34)[::-1].cumsum()[::-1]
    level = int(np.argmax(at_least <= MOST_CUTS))
    return f"{level}:{_signature(raw, levels, level)}:{_signature(raw, levels, level + 1)}"


def _signature(raw: bytes, levels: np.ndarray, level: int) -> str:
    ends = (np.flatnonzero(levels >= level) + 1).tolist()
    if not ends or ends[-1] < len(raw):
        ends.append(len(raw))
    return "".join(ALPHABET[zlib.crc32(raw[a:b]) >> 26] for a, b in zip([0, *ends], ends) if b > a)


def likeness(left: Column, right: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1: one minus their signatures' edit distance over the longer length.

    Fingerprints whose block sizes are more than one step apart have likeness 0.
    """
    part = lambda f, i: F.split_part(f, F.lit(":"), F.lit(i))
    level = lambda f: part(f, 1).cast("int")
    near = lambda a, b: F.coalesce(
        1 - F.levenshtein(a, b) / F.nullif(F.greatest(F.length(a), F.length(b)), F.lit(0)), F.lit(1.0)
    )
    return (
        F.when(left == right, 1.0)
        .when(level(left) == level(right), near(part(left, 2), part(right, 2)))
        .when(level(left) == level(right) + 1, near(part(left, 2), part(right, 3)))
        .when(level(left) + 1 == level(right), near(part(left, 3), part(right, 2)))
        .otherwise(0.0)
    )


def with_following(docs: DataFrame, id_col: str, text_col: str, rows_per_run: int = 500) -> DataFrame:
    """The documents dealt into runs of descending ids, each run followed by the first row of the next.

    Columns ``run, follower, id, text``, sorted within partitions by all of them
    (ids descending).  A row's next document is the row after it in its run; the
    last row of a run has ``follower`` set and only serves the one before it.
    The last document of all is followed by the first.

    Runs begin at ids picked by their hash, one in ``rows_per_run`` or about
    100,000 in total, whichever are fewer: their ids alone pass through the driver.
    """
    ids = docs.select(F.col(id_col).alias("id"))
    total, highest = ids.agg(F.count("*"), F.max("id")).first()
    one_in = max(rows_per_run, total // 100_000)
    picked = ids.where((F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0) & F.col("id").isNotNull()).distinct()
    starts = np.sort(np.array([r.id for r in picked.toLocalIterator()], np.int64))

    @F.pandas_udf("long")
    def run_of(some_ids: pd.Series) -> pd.Series:
        return pd.Series(len(starts) - np.searchsorted(starts, some_ids.to_numpy(np.int64)))

    run = F.when(F.col("id").isNull(), len(starts)).otherwise(run_of(F.coalesce("id", F.lit(0))))
    begins = F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0
    place = lambda number, follower: F.struct(number.alias("run"), F.lit(follower).alias("follower"))
    first = F.col("id").eqNullSafe(F.lit(highest))
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .withColumn("run", run)
        .select(
            F.explode(
                F.array_compact(
                    F.array(
                        place(F.col("run"), False),
                        F.when(begins & F.col("id").isNotNull(), place(F.col("run") - 1, True)),
                        F.when(first, place(F.lit(len(starts)).cast("long"), True)),
                    )
                )
            ).alias("place"),
            "id",
            "text",
        )
        .select("place.*", "id", "text")
        .repartition("run")
        .sortWithinPartitions("run", "follower", F.desc("id"), "text")
    )


def _edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _fingerprint_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    before = None
    for batch in batches:
        out = []
        for run, follower, doc, text in zip(batch["run"], batch["follower"], batch["id"], batch["text"]):
            print_ = fingerprint(text)
            if before and before[0] == run and not before[1]:
                _, _, prior, prior_text, prior_print = before
                edited = _edited(prior_text, text)
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                out.append((prior, len(prior_text), digest, prior_print, fingerprint(edited), print_))
            before = (run, follower, doc, text, print_)
        yield pd.DataFrame(
            out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]
        )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``, and how like they are to a half-replaced copy and to the next document.

    The copy of each text has its second half replaced by the start of the next
    document in descending id order, which shows how far an edit moves a
    fingerprint; the next document itself shows what unrelated texts score.
    """
    rows = with_following(documents.read(spark, tables_dir), "doc_id", "text").mapInPandas(
        _fingerprint_rows,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string",
    )
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
