"""Read the progress of any Kafka-sourced streaming query from its checkpoint folder.

Spark writes `offsets/N` when it plans batch N and `commits/N` when the batch completes. The offsets
file contains a version, the batch metadata and the end offsets, each on a separate line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    get,
    get_json_object,
    lag,
    lit,
    split,
    timestamp_millis,
)

_TOPIC_OFFSETS_SCHEMA = "map<string, map<string, bigint>>"


def read_checkpoint(spark: SparkSession, folder: str, query_name: str) -> DataFrame:
    """Return one row per retained batch and partition, using the `checkpoint_offsets` schema.

    A batch's start offset is the previous batch's end offset. If that is unavailable, as for the
    oldest retained batch, the offset range is reported as empty.
    """
    lines = split("value", "\n")
    planned_ms = get_json_object(get(lines, 1), "$.batchTimestampMs").cast("bigint")
    end_offsets_df = (
        _read_batch_files(spark, f"{folder}/offsets")
        .withColumn("planned_at", timestamp_millis(planned_ms))
        .withColumn(
            "ends",
            from_json(get(lines, 2), _TOPIC_OFFSETS_SCHEMA, {"mode": "FAILFAST"}),
        )
        .select("batch_id", "planned_at", explode("ends").alias("topic", "partitions"))
        .select("*", explode("partitions").alias("partition", "end_offset"))
    )
    commits_df = _read_batch_files(spark, f"{folder}/commits").select(
        "batch_id", "written_at"
    )
    partition_window = Window.partitionBy("topic", "partition").orderBy("batch_id")
    return end_offsets_df.join(commits_df, "batch_id", "left").select(
        "batch_id",
        lit(query_name).alias("query_name"),
        "topic",
        col("partition").cast("int").alias("partition_no"),
        coalesce(lag("end_offset").over(partition_window), "end_offset").alias(
            "start_offset"
        ),
        "end_offset",
        "planned_at",
        col("written_at").alias("committed_at"),
    )


def _read_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = spark.read.text(folder, wholetext=True).select(
        col("_metadata.file_name").try_cast("bigint").alias("batch_id"),
        col("_metadata.file_modification_time").alias("written_at"),
        "value",
    )
    return files_df.filter(col("batch_id").isNotNull())
