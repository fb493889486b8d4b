"""Conversations as training text, once from the view of each speaker.

Every participant takes the assistant's part in a rendering of their own.  The
others become users who are called by name, and only the assistant's words are
marked for training.  So a talk between several people teaches a model each of
their parts.

Conversations are rendered in parts of a bounded number of turns, so one very long
conversation is spread over many rows and tasks.  What the narrator said first goes
with every later part, so that each can be trained on by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.llm import documents

NARRATOR = "system"
PART_TURNS = 128

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"


def _without_markers(text: str) -> str:
    return text.replace("<|im_", "<| im_")


def render(speakers: list[str | None], texts: list[str | None], assistant: str) -> tuple[str, list[list[int]]]:
    """The turns as text, and the ``[start, end)`` characters of it to train on.

    A speaker's name stands after ``user``, on one line; one without a name is a
    plain user.  Turn markers inside a name or text are set apart by a blank, so they
    open no turn.
    """
    out, spans, length = [], [], 0
    for speaker, text in zip(speakers, texts):
        if speaker == assistant:
            header = "assistant"
        elif speaker == NARRATOR:
            header = NARRATOR
        else:
            name = _without_markers(" ".join((speaker or "").split()))
            header = f"user name={name}" if name else "user"
        opening = f"{_OPEN}{header}\n"
        said = _without_markers(text or "")
        if speaker == assistant:
            # The end marker is learnt too: it is how a turn ends.
            start = length + len(opening)
            spans.append([start, start + len(said) + len(_CLOSE) - 1])
        out += [opening, said, _CLOSE]
        length += len(opening) + len(said) + len(_CLOSE)
    return "".join(out), spans


def _render_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rendered = [
            render([t["speaker"] for t in turns], [t["text"] for t in turns], assistant)
            for turns, assistant in zip(batch["turns"], batch["assistant"])
        ]
        openings = ["" if text is None else render([NARRATOR], [text], "")[0] for text in batch["narration"]]
        yield batch.drop(columns=["turns", "narration"]).assign(
            opening=openings, text=[r[0] for r in rendered], trained=[r[1] for r in rendered]
        )


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``(conv_id, assistant, part, piece, first_turn, n_turns, opening, text, trained)`` for each conversation and participant.

    ``turns`` has ``conv_id, turn, role, text``; ``role`` names the speaker.
    ``part`` numbers the parts of a conversation, each of the turns from
    ``part * part_turns`` on.  Repeated turn numbers can give a part more rows than
    that; ``piece`` then numbers its runs of ``part_turns`` rows.  Joined by part and
    piece they are the whole rendering; ``part_turns`` above the longest conversation's
    turns gives it in one row.  ``opening`` is the conversation's first narrator turn,
    rendered, where it stands in an earlier row, and empty elsewhere.
    Everyone who speaks is a participant, except the narrator (``system``) and
    speakers without a name, whose turns appear in the others' renderings; a
    conversation of such turns alone has no rendering.  Turns with the same
    number are ordered by speaker and text, repeated ones stay, those without a
    number come first.  Other columns are not read.
    """
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long")
    in_order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    piece = F.floor((F.row_number().over(in_order) - 1) / part_turns)
    parts = (
        turns.select("conv_id", part.alias("part"), "turn", "role", "text")
        .withColumn("piece", piece)
        .groupBy("conv_id", "part", "piece")
        .agg(F.sort_array(F.collect_list(F.struct("turn", F.col("role").alias("speaker"), "text"))).alias("turns"))
        .withColumns({"first_turn": F.col("turns")[0]["turn"].cast("long"), "n_turns": F.size("turns")})
    )
    participants = (
        turns.where((F.col("role") != NARRATOR) & (F.col("role") != ""))
        .select(F.col("conv_id").alias("_conv"), F.col("role").alias("assistant"))
        .distinct()
    )
    place = F.struct("part", "piece")
    narrated = F.filter("turns", lambda t: t["speaker"] == NARRATOR)
    narrations = (
        parts.where(F.size(narrated) > 0)
        .groupBy(F.col("conv_id").alias("_narrated"))
        .agg(F.min(F.struct(place.alias("place"), F.coalesce(narrated[0]["text"], F.lit("")).alias("text"))).alias("first"))
    )
    conv = turns.schema["conv_id"].dataType.simpleString()
    return (
        parts.join(narrations, F.col("conv_id").eqNullSafe(F.col("_narrated")), "left")
        .withColumn("narration", F.when(F.col("first.place") < place, F.col("first.text")))
        .join(participants, F.col("conv_id").eqNullSafe(F.col("_conv")))
        .select("conv_id", "assistant", "part", "piece", "first_turn", "n_turns", "narration", "turns")
        .mapInPandas(
            _render_rows,
            f"conv_id {conv}, assistant string, part long, piece long, first_turn long, n_turns int, opening string, text string, trained array<array<int>>",
        )
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``conversations``, rendered once for each of their speakers."""
    return rotate_perspectives(documents.read(spark, tables_dir, "conversations"))
