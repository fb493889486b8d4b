"""A cheap first cut of visits before they are joined or sorted by visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 64 bits are kept in a row: at most a million rows, whatever the number of visitors.
VISITOR_BITS = 1 << 26


def probably_among(rows: DataFrame, visitors: DataFrame) -> DataFrame:
    """``rows`` without most of those whose visitor_id is not in ``visitors``; none of the others is lost.

    Every id sets one bit by its hash.  The bits are small enough to be sent to all
    rows, so what follows (a join on the ids, say) shuffles few rows in vain.  It
    still has to tell the ids apart.  Rows with a NULL id are left out.
    """
    known = F.col("visitor_id").isNotNull()
    bit = F.pmod(F.xxhash64("visitor_id"), F.lit(VISITOR_BITS))
    word, place = F.floor(bit / 64).alias("_word"), (bit % 64).cast("int").alias("_place")
    marks = visitors.where(known).select(word, place).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_marks"))
    marked = rows.where(known).select("*", word, place).join(F.broadcast(marks), "_word")
    return marked.where(F.bit_get("_marks", "_place") == 1).select(*rows.columns)
