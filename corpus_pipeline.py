"""From raw documents to training windows, in five stages.

Each stage works on what the one before has kept; its result is stored and read
again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import documents
from adcredit.llm.exact_dedup import exact_duplicates
from adcredit.llm.packing import pack_documents
from adcredit.llm.quality_model import judge, trusted_labels
from adcredit.llm.simhash_dedup import near_duplicates
from adcredit.llm.source_mixing import mix_sources
from adcredit.llm.token_ids import read_tokenizer
from adcredit.sources.sinks import output_path


def _only(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents whose ids are among the decisions; rows that share an id share its fate."""
    return docs.join(decisions.select(F.col("doc_id").alias("_kept")), F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that read unlike those labelled good."""
    return _only(docs, judge(docs, trusted_labels(spark, tables_dir)).where("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each group of documents that differ in white space at most."""
    return _only(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return _only(docs, near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents so that each source has its share of the words; copies are spread over the corpus."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return (
        docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .repartition("doc_id", "_copy")
        .select(*docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the documents' tokens into training windows."""
    return pack_documents(docs, read_tokenizer(documents.tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality", keep_good_text),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; every run stores its steps in a folder of its own."""
    folder = output_path(spark, f"corpus/{uuid4().hex}")
    docs = documents.read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
