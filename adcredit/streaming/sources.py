"""Streaming readers for the raw tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adcredit.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from adcredit.sources.tables import PLATFORM_TABLES, table_path


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType,
    stored_order: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of table ``name``: ``<name>.parquet`` as a folder, or as a file.

    A folder is streamed file by file; a single file is streamed from its
    parent folder through a name filter.  The declared schema is enforced.
    """
    path = table_path(tables_dir, name)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    if stored_order:
        df = df.select(
            "*",
            F.col("_metadata.file_modification_time").alias("src_time"),
            F.col("_metadata.file_path").alias("src_file"),
            F.col("_metadata.row_index").alias("src_row"),
        )
    return df


def stream_sessions(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return stream_table(spark, tables_dir, "sessions", SESSIONS_SCHEMA, **kw)


def stream_leads(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return stream_table(spark, tables_dir, "leads", LEADS_SCHEMA, **kw)


def stream_ads(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Both spend exports as one stream with an ``ad_platform`` label."""
    parts = [
        stream_table(spark, tables_dir, table, ADS_SCHEMA, **kw).withColumn("ad_platform", F.lit(platform))
        for platform, table in PLATFORM_TABLES.items()
    ]
    return parts[0].unionByName(parts[1])


# For streams whose state has about as many rows as their input.
_LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the default store holds every row in memory.

    A stream copies the settings when it starts, so the session gets its own back.
    """
    before = {name: spark.conf.get(name, None) for name in _LARGE_STATE}
    try:
        for name, value in _LARGE_STATE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
