"""Sessionization that lets late events from offline devices extend or merge existing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.values import (
    MICROS_PER_SECOND,
    fingerprint,
    micros_between,
    periods_since_epoch,
)
from weirflow.operators.events import INSTALL_ID, with_valid_event_time
from weirflow.operators.validation import good_rows, validate
from weirflow.sinks.keyed_table import KeyedTable
from weirflow.sources.captured import open_captured_log
from weirflow.sources.log import TopicLog
from weirflow.streaming.control import Batch, for_each_batch
from weirflow.streaming.monitor import Monitor
from weirflow.streaming.repeats import deduplicate_stream
from weirflow.topics import APP_EVENTS, APP_TOPIC, EVENT_KEY_FIELDS

SESSION_GAP_SECONDS = 30 * 60
SESSION_SCHEMA = (
    "appsflyer_id string, session_start timestamp, session_end timestamp, "
    "events bigint, purchases bigint"
)


class Sessions(Monitor):
    """Groups each install's deduplicated events into sessions separated by an inactivity gap.

    Spark's session windows emit a session only after the watermark closes it, and drop late events.
    Instead, each new event is upserted as a single-event session and merged with adjacent sessions.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self._sessions = KeyedTable(
            spark, f"{self.folder}/sessions", SESSION_SCHEMA, merge_sessions
        )

    def start(self, log: TopicLog, interval: str | None = None) -> StreamingQuery:
        events = with_valid_event_time(
            good_rows(validate(log.stream(APP_TOPIC), APP_EVENTS.narrowed()))
        )
        single_event_sessions = events.select(
            fingerprint(*EVENT_KEY_FIELDS).alias("identity"),
            INSTALL_ID,
            col("event_at").alias("session_start"),
            col("event_at").alias("session_end"),
            lit(1).alias("events"),
            (col("event_name") == "purchase").cast("int").alias("purchases"),
        )
        new_sessions = deduplicate_stream(single_event_sessions, "identity").drop(
            "identity"
        )
        return for_each_batch(new_sessions, self._upsert, self.checkpoint, interval)

    def read(self) -> DataFrame:
        """Return one row per session, including sessions that are still open."""
        return self._sessions.read()

    def _upsert(self, batch: Batch) -> None:
        self._sessions.upsert(batch.rows, batch.number)


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each install's sessions that overlap or are at most `SESSION_GAP_SECONDS` apart.

    Sessions that start in the same gap-sized time bucket always merge, so they are pre-aggregated.
    This leaves at most 48 rows per install per day for the window function to sort.
    """
    aggregates = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    ]
    install_window = Window.partitionBy(INSTALL_ID).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        install_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = micros_between(max_previous_end, "session_start")
    return (
        sessions.groupBy(
            INSTALL_ID, periods_since_epoch(col("session_start"), SESSION_GAP_SECONDS)
        )
        .agg(*aggregates)
        .withColumn(
            "follows_break", gap_micros > SESSION_GAP_SECONDS * MICROS_PER_SECOND
        )
        .withColumn("session_no", count_if("follows_break").over(install_window))
        .groupBy(INSTALL_ID, "session_no")
        .agg(*aggregates)
        .drop("session_no")
    )


def stream_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally sessionize each install's events, including arbitrarily late ones."""
    return Sessions(spark, folder).catch_up(open_captured_log(spark, data_dir))
