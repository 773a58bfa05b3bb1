"""Operational reports on the topic log and its consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirflow.operators import delivery, log_health
from weirflow.sources.captured import read_log, read_log_repartitioned, read_table
from weirflow.topics import APP_EVENTS, APP_TOPIC


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition skew caused by keying on bundle ID, and each partition's hottest key."""
    return log_health.compute_partition_load(read_log(spark, data_dir))


def miskeyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records not keyed by their bundle ID, which lose the per-app ordering guarantee."""
    return log_health.find_miskeyed(read_log_repartitioned(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps within each partition, which a consumer would see as data loss."""
    return log_health.find_offset_gaps(read_log(spark, data_dir))


def header_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record headers to identify the producers and relays that write to each topic."""
    return log_health.summarize_headers(read_log(spark, data_dir))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event arrival delay percentiles per app, to help choose the allowed lateness."""
    return log_health.compute_arrival_delays(read_log(spark, data_dir, APP_TOPIC))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each streaming query's consumer lag from its checkpointed offsets."""
    checkpoints_df = read_table(spark, data_dir, "checkpoint_offsets")
    return delivery.compute_consumer_lag(read_log(spark, data_dir), checkpoints_df)


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and throughput of past micro-batches, to help choose a trigger interval."""
    checkpoints_df = read_table(spark, data_dir, "checkpoint_offsets")
    return delivery.compute_batch_metrics(read_log(spark, data_dir), checkpoints_df)


def one_sided_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records consumed by only one of two independent queries, and flag those that were lost."""
    checkpoints_df = read_table(spark, data_dir, "checkpoint_offsets")
    return delivery.find_single_query_records(
        read_log(spark, data_dir, APP_TOPIC), checkpoints_df, APP_EVENTS
    )


def reconcile_log_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the destination table to find missing or duplicated events."""
    stored_df = read_table(spark, data_dir, "stored_events")
    return delivery.compare_with_table(read_log(spark, data_dir, APP_TOPIC), stored_df)
