"""Detection of consecutive validation failures in a sender's app events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirflow.frames import cached
from weirflow.functions.keys import sender
from weirflow.operators.ordering import (
    with_running_aggregates,
    running_min,
    slice_by_sequence,
)
from weirflow.operators.validation import validate
from weirflow.sinks.keyed_table import KeyedTable
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sources.captured import open_captured_log
from weirflow.sources.log import TopicLog
from weirflow.streaming.control import Batch
from weirflow.streaming.monitor import Monitor
from weirflow.streaming.steps import for_each_step
from weirflow.topics import APP_EVENTS, APP_TOPIC

MIN_INCIDENT_STREAK_LENGTH = 3
ENDED_STREAKS_TABLE = "endedstreaks"
STREAK_SCHEMA = (
    "partition_no int, sender string, first_offset bigint, last_offset bigint, "
    "records bigint, recovered boolean"
)
_SENDER_KEY = ("partition_no", "sender")


class RejectStreaks(Monitor):
    """Tracks streaks of consecutive invalid records per sender and partition.

    A streak is identified by the offset of the valid record that ends it. That offset is a running
    minimum, computed in slices so that a skewed sender is not processed by a single task. An open
    streak is carried into the next batch as one pre-aggregated row.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self._tables = ParquetWarehouse(spark, f"{self.folder}/tables")
        self._open = KeyedTable(spark, f"{self.folder}/open-streaks", STREAK_SCHEMA)

    def start(self, log: TopicLog, interval: str | None = None) -> StreamingQuery:
        self._tables.ensure(ENDED_STREAKS_TABLE, StructType.fromDDL(STREAK_SCHEMA))
        records = log.stream(APP_TOPIC, in_offset_order=True)
        return for_each_step(records, self._extend, self.checkpoint, interval)

    def read(self) -> DataFrame:
        """Return one row per open or ended streak that meets the incident threshold."""
        open_streaks = self._open.read().filter(
            col("records") >= MIN_INCIDENT_STREAK_LENGTH
        )
        return self._tables.read(ENDED_STREAKS_TABLE).unionByName(open_streaks)

    def _extend(self, batch: Batch) -> None:
        open_streaks = self._open.read(before=batch.number).withColumnRenamed(
            "recovered", "is_good"
        )
        partial_streaks = _records_to_streaks(batch.rows).unionByName(open_streaks)
        with cached(partial_streaks), cached(
            _merge_streaks(partial_streaks)
        ) as streaks:
            ended_streaks = streaks.filter(
                col("recovered") & (col("records") >= MIN_INCIDENT_STREAK_LENGTH)
            )
            self._tables.append(ENDED_STREAKS_TABLE, ended_streaks, batch.load_id)
            self._open.replace(streaks.filter(~col("recovered")), batch.number)


def _records_to_streaks(records: DataFrame) -> DataFrame:
    """Validate each record and convert it to a streak of length one."""
    return validate(records, APP_EVENTS.narrowed()).select(
        "partition_no",
        sender(col("msg_key")).alias("sender"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        lit(1).alias("records"),
        "is_good",
    )


def _merge_streaks(partial_streaks: DataFrame) -> DataFrame:
    aggregates = {"ended_by": running_min(when(col("is_good"), col("last_offset")))}
    sliced = slice_by_sequence(partial_streaks, "last_offset")
    return (
        with_running_aggregates(
            sliced, _SENDER_KEY, ["last_offset"], aggregates, descending=True
        )
        .filter(~col("is_good"))
        .groupBy(*_SENDER_KEY, "ended_by")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("records").alias("records"),
            col("ended_by").isNotNull().alias("recovered"),
        )
        .drop("ended_by")
    )


def stream_reject_streaks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report an incident when several consecutive records from one sender fail validation."""
    return RejectStreaks(spark, folder).catch_up(open_captured_log(spark, data_dir))
