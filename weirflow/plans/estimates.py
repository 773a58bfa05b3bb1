"""Jobs that use sketches to approximate results that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirflow.operators import log_health, sketches
from weirflow.operators.validation import good_rows, validate
from weirflow.sources.captured import read_log, read_table
from weirflow.storage import new_run_folder, write_and_read
from weirflow.topics import APP_EVENTS, APP_TOPIC, EVENT_KEY_FIELDS


def approx_active_installs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate daily and weekly active installs from them."""
    daily_sketches_df = sketches.build_daily_install_sketches(
        read_table(spark, data_dir, "stored_events")
    )
    written_df = write_and_read(
        daily_sketches_df, output_dir or new_run_folder(spark, "install-sketches")
    )
    return sketches.estimate_active_installs(written_df)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the wide events table in one pass: non-null and approximate distinct counts."""
    events_df = read_table(spark, data_dir, "stored_events")
    return sketches.estimate_column_cardinality(
        events_df, events_df.drop("row_id").columns
    )


def approx_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message size quantiles per topic, for tuning batch sizes and producer limits."""
    return log_health.size_quantiles(read_log(spark, data_dir))


def approx_already_stored(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check log records against a Bloom filter of stored events so most can skip an exact check."""
    bloom_filter = sketches.BloomFilter.write(
        read_table(spark, data_dir, "stored_events"),
        EVENT_KEY_FIELDS,
        output_dir or new_run_folder(spark, "stored-events-filter"),
    )
    validated_df = validate(read_log(spark, data_dir, APP_TOPIC), APP_EVENTS.narrowed())
    return bloom_filter.screen(
        good_rows(validated_df, "partition_no", "msg_offset"), "maybe_stored"
    )
