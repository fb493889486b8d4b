"""Token ids as Parquet files for training readers.

Documents are stored in ascending id order as list columns.  Ids of a vocabulary
repeat, so they are dictionary-encoded; row groups and pages are kept small, and
the page index that Parquet writes for them lets a reader fetch the tokens of a
few documents, or the counts alone, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.llm import documents
from adcredit.llm.token_ids import encoder, read_tokenizer, text_batches
from adcredit.sources.sinks import output_path

END_ID = 1
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 2000


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    drops_white_space: bool = False,
) -> None:
    """Writes ``(doc_id, n_tokens, token_ids)`` in ascending id order to the new folder ``path``.

    File by file and row by row the ids ascend; NULL ids come first, repeated rows
    are written one by one.  Each document ends with ``end_id``, so a NULL or empty
    text is one token long.  Other columns of ``docs`` are not read.
    """
    row = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int32()), ("token_ids", pa.list_(pa.int32()))])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json, drops_white_space).encode
        end = np.array([end_id], "<u4").tobytes()
        for part in text_batches(batches):
            encoded = [ids + end for ids in encode(part.column(1).to_pylist())]
            counts = np.array([len(ids) // 4 for ids in encoded], np.int32)
            offsets = np.concatenate([[0], counts.cumsum()]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), np.int32))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), lists], schema=row)

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(tokens, "doc_id long, n_tokens int, token_ids array<int>")
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("parquet.enable.dictionary", True)
        .option("compression", "zstd")
        .parquet(path)
    )


def token_positions(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """``(doc_id, start, n_tokens)`` of the files' documents: ``start`` counts the tokens of all documents before.

    Reads the counts only.  With ``checksums``, the ids are read as well and
    ``ids_crc32`` is added: the CRC-32 of each document's ids as little-endian
    unsigned 32-bit integers.  Each file is summed for itself and then moved by the
    total of the files before it.
    """
    stored = spark.read.parquet(path).select(
        "doc_id",
        F.col("n_tokens").cast("long"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        *(["token_ids"] if checksums else []),
    )
    earlier = Window.orderBy(F.asc_nulls_first("first_id"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        stored.groupBy("file")
        .agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("total"))
        .select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    )
    if checksums:
        stored = stored.mapInArrow(_checksums, "doc_id long, n_tokens long, file string, row long, ids_crc32 long")
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        stored.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(files, "file")
        .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", *(["ids_crc32"] if checksums else []))
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the checksum of each list of ids, the last column, in its place."""
    for batch in batches:
        *others, lists = batch.columns
        offsets, ids = lists.offsets.to_pylist(), memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4"))
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([*others, pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "file", "row", "ids_crc32"])


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the word-level BPE ids of all ``documents`` and returns each one's place and checksum from the files."""
    tokenizer = read_tokenizer(documents.tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    path = output_path(spark, f"token_ids/{uuid4().hex}")
    write_token_files(documents.read(spark, tables_dir), path, tokenizer, drops_white_space=True)
    return token_positions(spark, path, checksums=True)
