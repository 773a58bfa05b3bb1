"""Decode log records, serialize stored rows as messages and assign topic partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
)

from weirflow.declarations import DeclaredTable
from weirflow.frames import quoted
from weirflow.functions.headers import decode_headers, build_numeric_header
from weirflow.functions.keys import KEY_FIELD, kafka_partition_hash, string_key
from weirflow.functions.values import as_text
from weirflow.operators.joins import with_memoized_column
from weirflow.operators.ordering import SLICE, SLICE_BITS, number_rows

ROW_ID_HEADER = "row-id"
OLD_POSITION_SCHEMA = "old_partition int, old_offset bigint"


def records_as_text(records_df: DataFrame) -> DataFrame:
    """Decode each record's key, value and headers as text, keeping its position and timestamp."""
    return records_df.select(
        "partition_no",
        "msg_offset",
        "msg_time",
        "timestamp_type",
        as_text(col("msg_key")).alias("key_text"),
        as_text(col("msg_value")).alias("value_text"),
        decode_headers(col("headers")).alias("headers"),
    )


def rows_as_messages(
    stored_df: DataFrame, table: DeclaredTable, topic: str
) -> DataFrame:
    """Serialize stored rows as JSON messages that round-trip to the same rows.

    The payload holds the row's declared, non-null columns. The row_id is sent in a header.
    """
    declared_cols = [
        quoted(name) for name in table.field_names if name in stored_df.columns
    ]
    payload = to_json(struct(*declared_cols), {"ignoreNullFields": "true"})
    return stored_df.select(
        lit(topic).alias("topic"),
        string_key(col(KEY_FIELD)).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
        current_timestamp().alias("msg_time"),
        build_numeric_header(ROW_ID_HEADER, col("row_id")).alias("headers"),
        col("row_id").alias("sequence"),
    )


def assign_partitions_by_key(
    df: DataFrame, num_partitions: Column | int, otherwise_by: str
) -> DataFrame:
    """Add the `partition_no` that a Kafka producer would choose for each `msg_key`.

    Rows with a null key fall back to the `otherwise_by` column modulo `num_partitions`.
    """
    hashed_df = with_memoized_column(
        df, "key_hash", kafka_partition_hash(col("msg_key")), key="msg_key"
    )
    partition_no = pmod(coalesce("key_hash", otherwise_by), lit(num_partitions)).cast(
        "int"
    )
    return hashed_df.withColumn("partition_no", partition_no).drop("key_hash")


def reassign_partitions(records_df: DataFrame, num_partitions: int) -> DataFrame:
    """Reassign records to `num_partitions` partitions per topic, also returning their old position.

    Keyed records are partitioned as a Kafka producer would. Records with a null key keep their
    partition if it still exists. New offsets follow the old positions, preserving per-key order.
    """
    renamed_df = records_df.withColumnsRenamed(
        {"partition_no": "old_partition", "msg_offset": "old_offset"}
    )
    sliced_df = assign_partitions_by_key(
        renamed_df, num_partitions, otherwise_by="old_partition"
    ).withColumn(SLICE, struct("old_partition", shiftright("old_offset", SLICE_BITS)))
    numbered_df = number_rows(
        sliced_df, ["topic", "partition_no"], ["old_offset"], "msg_offset"
    )
    return numbered_df.withColumn("msg_offset", col("msg_offset") - 1)
