"""Detection of senders that are inactive for several hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.values import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    as_text,
    micros_between,
    periods_since_epoch,
)
from weirflow.sinks.keyed_table import KeyedTable
from weirflow.sources.captured import open_captured_log
from weirflow.sources.log import TopicLog
from weirflow.streaming.control import Batch, for_each_batch
from weirflow.streaming.monitor import Monitor

INACTIVITY_THRESHOLD_SECONDS = 12 * SECONDS_PER_HOUR
ACTIVITY_SCHEMA = "topic string, sender string, period bigint, first_seen timestamp, last_seen timestamp"


class SenderSilences(Monitor):
    """Tracks each sender's first and last timestamp per time bucket to detect inactivity gaps.

    The bucket size equals the inactivity threshold, so no reportable gap fits inside a bucket and
    these two timestamps suffice. A late record that splits or removes a gap updates only its bucket.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self._activity = KeyedTable(
            spark, f"{self.folder}/activity", ACTIVITY_SCHEMA, _merge_activity_bounds
        )

    def start(self, log: TopicLog, interval: str | None = None) -> StreamingQuery:
        activity_events = log.stream().select(
            "topic",
            as_text(col("msg_key")).alias("sender"),
            periods_since_epoch(col("msg_time"), INACTIVITY_THRESHOLD_SECONDS).alias(
                "period"
            ),
            col("msg_time").alias("first_seen"),
            col("msg_time").alias("last_seen"),
        )
        activity = _merge_activity_bounds(activity_events)
        return for_each_batch(
            activity, self._upsert, self.checkpoint, interval, "update"
        )

    def read(self) -> DataFrame:
        """Return one row per inactivity gap.

        `silent_until` is null if the gap is still open as of the latest record in the log.
        """
        activity = self._activity.read()
        latest_timestamp = activity.agg(F.max("last_seen")).scalar()
        sender_window = Window.partitionBy("topic", "sender").orderBy("period")
        gap_micros = micros_between(
            "silent_from", coalesce("silent_until", latest_timestamp)
        )
        return (
            activity.filter(col("sender").isNotNull())
            .select(
                "topic",
                "sender",
                col("last_seen").alias("silent_from"),
                lead("first_seen").over(sender_window).alias("silent_until"),
            )
            .filter(gap_micros > INACTIVITY_THRESHOLD_SECONDS * MICROS_PER_SECOND)
        )

    def _upsert(self, batch: Batch) -> None:
        self._activity.upsert(batch.rows, batch.number)


def _merge_activity_bounds(activity: DataFrame) -> DataFrame:
    return activity.groupBy("topic", "sender", "period").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def stream_silent_senders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect senders that exceed the inactivity threshold, including those still inactive."""
    return SenderSilences(spark, folder).catch_up(open_captured_log(spark, data_dir))
