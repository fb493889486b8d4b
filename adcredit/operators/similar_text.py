"""Pairs of similar texts without comparing every text with every other one.

A text that is at most ``k`` edits from another still holds one of its ``k + 1``
pieces unchanged, moved by at most ``k`` places.  So the texts on one side are cut
into such pieces, those on the other side offer each place where a piece could
stand, and an equi-join on the pieces finds the pairs whose distance is worth
computing.  The number of keys depends on ``k`` alone, not on a text's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def similar_pairs(
    left: DataFrame, right: DataFrame, text: str, match_text: str, same: list[str], most_edits: int, allowed: Column
) -> DataFrame:
    """Rows of ``left`` and ``right`` whose texts are within ``allowed`` edits, joined, with ``edits`` added.

    An edit inserts, deletes or replaces one character.  ``allowed`` is a column of
    ``left`` and never above ``most_edits``.  The columns ``same`` are in both
    tables and have to be equal; other columns of the two must have different
    names.  Rows with a NULL in the text or in ``same`` have no pairs.
    """
    parts = most_edits + 1
    length = F.char_length(text)
    begin = F.floor(F.col("_part") * F.col("_length") / parts).cast("int")
    size = F.floor((F.col("_part") + 1) * F.col("_length") / parts).cast("int") - begin
    part = F.explode(F.array(*map(F.lit, range(parts))))

    pieces = (
        right.withColumns({"_length": F.char_length(match_text), "_part": part})
        .withColumn("_piece", F.substring(F.col(match_text), begin + 1, size))
    )
    first, last = F.greatest(F.lit(0), begin - F.col("_allowed")), F.least(begin + F.col("_allowed"), length - size)
    offers = (
        left.withColumn("_allowed", allowed)
        .withColumn("_length", F.explode(F.sequence(F.greatest(F.lit(0), length - F.col("_allowed")), length + F.col("_allowed"))))
        .withColumn("_part", part)
        .where(first <= last)
        .withColumn("_at", F.explode(F.sequence(first, last)))
        .withColumn("_piece", F.substring(F.col(text), F.col("_at") + 1, size))
        .drop("_at")
        .distinct()
    )
    found = offers.join(pieces, [*same, "_length", "_part", "_piece"]).drop("_length", "_part", "_piece").distinct()
    return (
        found.withColumn("edits", F.levenshtein(text, match_text, most_edits))
        .where(F.col("edits").between(0, F.col("_allowed")))
        .drop("_allowed")
    )
