"""Reject rate of app events per partition over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from weirflow.operators.validation import validate
from weirflow.sinks.keyed_table import KeyedTable
from weirflow.sources.captured import open_captured_log
from weirflow.sources.log import TopicLog
from weirflow.streaming.control import Batch, for_each_batch
from weirflow.streaming.monitor import Monitor
from weirflow.topics import APP_EVENTS, APP_TOPIC

WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"
WINDOW_SCHEMA = "window_start timestamp, partition_no int, records bigint, bad bigint"


class SlidingRejectRate(Monitor):
    """Upserts the windows updated by each batch. No watermark is set, so late records count."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self._windows = KeyedTable(
            spark, f"{self.folder}/windows", WINDOW_SCHEMA, _merge_window_counts
        )

    def start(self, log: TopicLog, interval: str | None = None) -> StreamingQuery:
        counts = (
            validate(log.stream(APP_TOPIC), APP_EVENTS.narrowed())
            .groupBy(
                window("msg_time", WINDOW_DURATION, SLIDE_DURATION), "partition_no"
            )
            .agg(count("*").alias("records"), count_if(~col("is_good")).alias("bad"))
            .select(
                col("window.start").alias("window_start"),
                "partition_no",
                "records",
                "bad",
            )
        )
        return for_each_batch(counts, self._upsert, self.checkpoint, interval, "update")

    def read(self) -> DataFrame:
        """Return one row for each window and partition that has records."""
        return self._windows.read().withColumn("bad_share", col("bad") / col("records"))

    def _upsert(self, batch: Batch) -> None:
        self._windows.upsert(batch.rows, batch.number)


def _merge_window_counts(windows: DataFrame) -> DataFrame:
    # Window counts increase monotonically, so the maximum is the latest value.
    return windows.groupBy("window_start", "partition_no").agg(
        F.max("records").alias("records"), F.max("bad").alias("bad")
    )


def stream_sliding_reject_rate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute records, rejects and the reject rate per partition over a one-hour sliding window."""
    return SlidingRejectRate(spark, folder).catch_up(open_captured_log(spark, data_dir))
