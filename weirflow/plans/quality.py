"""Data quality reports on faulty senders, invalid values and distribution drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.operators import quality
from weirflow.operators.validation import good_rows, validate
from weirflow.sources.captured import read_log, read_table
from weirflow.topics import APP_EVENTS, APP_TOPIC, PLAY_TOPIC, PLAY_TRANSACTIONS

DRIFT_COLUMNS = (
    "event_name",
    "platform",
    "country_code",
    "media_source",
    "app_version",
    "sdk_version",
)


def reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect broken releases by flagging days when a sender's reject rate spikes above its baseline."""
    return quality.daily_reject_alerts(read_log(spark, data_dir, APP_TOPIC), APP_EVENTS)


def quarantine_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five senders per day by number of quarantined records."""
    return quality.top_rejected_senders(read_table(spark, data_dir, "stored_rejects"))


def value_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed IDs, timestamps, amounts, flags and country codes in the stored events."""
    return quality.find_format_violations(read_table(spark, data_dir, "stored_events"))


def field_value_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the valid events in the log and the stored events."""
    validated_df = validate(
        read_log(spark, data_dir, APP_TOPIC), APP_EVENTS.narrowed(*DRIFT_COLUMNS)
    )
    stored_df = read_table(spark, data_dir, "stored_events")
    return quality.compute_distribution_drift(
        good_rows(validated_df), stored_df, DRIFT_COLUMNS
    )


def order_state_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store orders with invalid state sequences, a sign of lost or rejected notifications."""
    records_df = read_log(spark, data_dir, PLAY_TOPIC)
    state_changes_df = good_rows(
        validate(records_df, PLAY_TRANSACTIONS.narrowed()), "msg_time"
    )
    return quality.find_order_anomalies(
        state_changes_df, now=records_df.agg(F.max("msg_time")).scalar()
    )
