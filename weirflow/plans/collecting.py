"""Collector batch jobs: publishing requests, auditing them and rewriting topics."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_object_keys, size

from weirflow.frames import cached, collect_metadata, repartition_if_few_splits
from weirflow.functions.headers import get_numeric_header
from weirflow.functions.values import as_text
from weirflow.operators import admission
from weirflow.operators.records import (
    OLD_POSITION_SCHEMA,
    ROW_ID_HEADER,
    reassign_partitions,
    rows_as_messages,
)
from weirflow.sources.captured import (
    resolve_output_folder,
    read_log,
    read_log_repartitioned,
    read_table,
)
from weirflow.sources.file_log import FileLog
from weirflow.sources.log import TopicLog
from weirflow.storage import new_run_folder
from weirflow.topics import ALLOWED_TOPICS, APP_EVENTS, APP_TOPIC, DEFAULT_PARTITIONS

logger = logging.getLogger(__name__)


def publish_new(
    messages_df: DataFrame, log: TopicLog, id_header: str, *topics: str
) -> None:
    """Publish the messages whose `sequence` is not already an `id_header` value in the topics.

    This is idempotent: rerunning the same input adds nothing, and new or extended input adds only
    the new messages.
    """
    published_ids_df = log.batch(*topics).select(
        get_numeric_header(col("headers"), id_header).alias("sequence")
    )
    if published_ids_df.isEmpty():
        log.publish(messages_df, uuid.uuid4().hex)
        return
    with cached(
        messages_df.join(published_ids_df.dropna(), "sequence", "left_anti")
    ) as unpublished_df:
        log.publish(unpublished_df, uuid.uuid4().hex)


def publish_requests(requests_df: DataFrame, log: TopicLog, num_partitions: int) -> int:
    """Create missing topics, publish each accepted request once and return the accepted count."""
    log.create_topics(ALLOWED_TOPICS, num_partitions)
    validated_df = admission.validate_requests(
        admission.deduplicate_requests(requests_df)
    )
    with cached(admission.build_accepted_messages(validated_df)) as messages_df:
        accepted_count = messages_df.count()
        publish_new(messages_df, log, admission.REQUEST_ID_HEADER, *ALLOWED_TOPICS)
    logger.info("Accepted %d requests", accepted_count)
    return accepted_count


def collect_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish accepted requests to partitioned topics, keyed by bundle ID, and read them back."""
    log = FileLog(spark, output_dir or new_run_folder(spark, "published"))
    publish_requests(
        read_table(spark, data_dir, "collector_requests"), log, num_partitions
    )
    return log.batch().select(
        get_numeric_header(col("headers"), admission.REQUEST_ID_HEADER).alias(
            "request_id"
        ),
        "topic",
        as_text(col("msg_key")).alias("key_text"),
        as_text(col("msg_value")).alias("value_text"),
        "partition_no",
    )


def refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests that the collector rejects, with the rejection reason."""
    validated_df = admission.validate_requests(
        read_table(spark, data_dir, "collector_requests")
    )
    return admission.deduplicate_requests(admission.get_rejected_requests(validated_df))


def number_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the receipt log: a sequence number and field count for each accepted request."""
    return admission.build_receipt_log(
        read_table(spark, data_dir, "collector_requests")
    )


def unpublished_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requests that were acknowledged but never published to the log."""
    requests_df = repartition_if_few_splits(
        read_table(spark, data_dir, "collector_requests"), "request_id"
    )
    return admission.find_unpublished(
        requests_df, read_log_repartitioned(spark, data_dir, *ALLOWED_TOPICS)
    )


def republish_stored_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Serialize the stored events as keyed messages to replay history into a topic."""
    log = FileLog(spark, output_dir or new_run_folder(spark, "republished"))
    log.create_topics([APP_TOPIC], num_partitions)
    events_df = read_table(spark, data_dir, "stored_events")
    publish_new(
        rows_as_messages(events_df, APP_EVENTS, APP_TOPIC),
        log,
        ROW_ID_HEADER,
        APP_TOPIC,
    )
    value_text = as_text(col("msg_value"))
    return log.batch(APP_TOPIC).select(
        get_numeric_header(col("headers"), ROW_ID_HEADER).alias("row_id"),
        "topic",
        as_text(col("msg_key")).alias("key_text"),
        value_text.alias("value_text"),
        size(json_object_keys(value_text)).alias("field_count"),
    )


def repartition_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_partitions: int = 32,
) -> DataFrame:
    """Copy the log into topics with more partitions, preserving per-key ordering."""
    records_df = read_log(spark, data_dir)
    topics = collect_metadata(records_df.select("topic").distinct(), "topics")
    target_log = FileLog(
        spark,
        resolve_output_folder(
            spark, data_dir, output_dir, "repartitioned", "topic_log"
        ),
    )
    target_log.create_topics([row.topic for row in topics], num_partitions)
    target_log.append(reassign_partitions(records_df, num_partitions), "copy")
    return target_log.batch(extra_columns=OLD_POSITION_SCHEMA).select(
        "topic",
        col("old_partition").alias("partition_no"),
        col("old_offset").alias("msg_offset"),
        col("partition_no").alias("new_partition"),
        col("msg_offset").alias("new_offset"),
    )
