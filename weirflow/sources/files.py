"""Streaming source for a Parquet file or directory tree that picks up new files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES_PER_CORE = 64 * 1024 * 1024
# By default Spark silently skips files over a week older than the newest, which can affect copies.
_UNLIMITED_FILE_AGE = "36500d"


def default_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


def stream_files(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None
) -> DataFrame:
    """Stream Parquet files, oldest first. Without a size limit, each batch reads all new files."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)
