"""Reading the text tables that the corpus jobs work on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.sources.tables import table_path

WHITE = r"\x20\x09-\x0D"
"""ASCII white space, as the inside of a character class."""


def read(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, table))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of the vocabulary file ``name``; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_up_to(stored: DataFrame, rows: int) -> DataFrame:
    """``stored`` (a checkpoint or table), marked for a broadcast join if it has at most ``rows`` rows."""
    return F.broadcast(stored) if stored.count() <= rows else stored
