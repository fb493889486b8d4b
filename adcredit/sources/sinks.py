"""Writers: stored tables, CSV exports and the shared storage locations.

Output tables go under ``<warehouse>/adcredit/<name>``, where ``<warehouse>``
is the session's ``spark.sql.warehouse.dir`` (a shared folder on a cluster).
Writes overwrite, so a rerun replaces a table instead of appending to it.
Partitioned tables use dynamic partition overwrite where only some
partitions change.

Lineage is cut with ``DataFrame.checkpoint()`` into the folder named by
``spark.checkpoint.dir``; when a session has none, one is set under the
warehouse so that checkpoints never land on a machine-local temp folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Stand-in the reader gives a quoted empty field, told apart from an empty
# (NULL) field and turned back into an empty string after parsing.
_EMPTY_MARK = "\u0000empty\u0000"


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Location of the stored table ``name``."""
    return f"{warehouse_dir(spark)}/adcredit/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = f"{warehouse_dir(spark)}/adcredit/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Progress folder of the streaming job ``name``, beside its tables.

    The session's checkpoint folder changes with every process; progress kept
    there would be lost on a restart while the tables stay.
    """
    return output_path(spark, f"_progress/{name}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` (overwrite) and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there; other faults are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def store(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the stored table ``name`` and return it read back."""
    stored = write_table(df, output_path(spark, name), partition_by)
    return stored.select(*df.columns)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a CSV folder: header, UTF-8, millisecond timestamps, NULL as empty.

    NULL is written as an empty unquoted field and an empty string as ``""``,
    so the two stay apart when the file is read back.  Blanks around values
    are kept: tags are compared as stored.
    """
    # repartition(1) moves only the final rows; coalesce(1) would pull the
    # whole upstream stage into one task.
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escapeQuotes", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


class CsvRoundTripError(ValueError):
    """An exported CSV folder does not hold the rows that were written."""


def _row_digest(df: DataFrame) -> tuple:
    """Count and order-free hash of all rows, with times to the millisecond and NULL apart from other values."""
    cols = [
        F.date_format(f.name, CSV_TIMESTAMP_FORMAT) if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    h = F.xxhash64(*cols, *[c.isNull() for c in cols])
    return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first())


def check_csv(path: str, written: DataFrame, schema: T.StructType) -> None:
    """Reads every exported row back with its declared types and compares all of them with ``written``."""
    spark = written.sparkSession
    expected = written.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if _row_digest(read_csv(spark, path, schema)) != _row_digest(expected):
        raise CsvRoundTripError(f"rows read back from {path} differ from the rows written")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV folder back with an explicit schema (never inferred)."""
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return _restore_empty(raw)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV folder back as text columns, header checked by name."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return _restore_empty(raw)


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
