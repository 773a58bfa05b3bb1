"""Per-install profiles built from stored historical events and updated from the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from weirflow.operators.events import INSTALL_ID, with_valid_event_time
from weirflow.operators.validation import good_rows, validate
from weirflow.sinks.keyed_table import KeyedTable
from weirflow.sources.captured import open_captured_log, read_table
from weirflow.sources.log import TopicLog
from weirflow.streaming.control import Batch, for_each_batch
from weirflow.streaming.monitor import Monitor
from weirflow.topics import APP_EVENTS, APP_TOPIC

PROFILE_SCHEMA = (
    "appsflyer_id string, first_event_at timestamp, "
    "last_event struct<event_at:timestamp,event_name:string>, "
    "last_account struct<event_at:timestamp,customer_user_id:string>"
)


class InstallProfiles(Monitor):
    """Tracks each install's first event, last event and latest account.

    Every profile field is a min or max aggregate, so merging is idempotent and independent of
    arrival order, and historical events may overlap with the log.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self._profiles = KeyedTable(
            spark, f"{self.folder}/profiles", PROFILE_SCHEMA, _merge_profiles
        )

    def seed(self, stored_events: DataFrame) -> None:
        """Initialize the profiles from stored events, unless profiles already exist."""
        self._profiles.seed(_events_to_profiles(stored_events))

    def start(self, log: TopicLog, interval: str | None = None) -> StreamingQuery:
        events = good_rows(
            validate(log.stream(APP_TOPIC), APP_EVENTS.narrowed("customer_user_id"))
        )
        return for_each_batch(
            _events_to_profiles(events), self._upsert, self.checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return one row per install."""
        return self._profiles.read().select(
            INSTALL_ID,
            "first_event_at",
            col("last_event.event_at").alias("last_event_at"),
            col("last_event.event_name").alias("last_event_name"),
            "last_account.customer_user_id",
        )

    def _upsert(self, batch: Batch) -> None:
        self._profiles.upsert(batch.rows, batch.number)


def _events_to_profiles(events: DataFrame) -> DataFrame:
    account = when(
        col("customer_user_id") != "", struct("event_at", "customer_user_id")
    )
    return with_valid_event_time(events).select(
        INSTALL_ID,
        col("event_at").alias("first_event_at"),
        struct("event_at", "event_name").alias("last_event"),
        account.alias("last_account"),
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(INSTALL_ID).agg(
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event").alias("last_event"),
        F.max("last_account").alias("last_account"),
    )


def stream_install_profiles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a profile per install, seeded from stored events and upserted from the stream."""
    monitor = InstallProfiles(spark, folder)
    monitor.seed(read_table(spark, data_dir, "stored_events"))
    return monitor.catch_up(open_captured_log(spark, data_dir))
