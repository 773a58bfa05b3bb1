"""Bounded-memory detection of heavy-hitter installs, such as test devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, inline
from pyspark.sql.streaming import StreamingQuery

from weirflow.frames import evaluate_once
from weirflow.functions.messages import parse_string_fields
from weirflow.operators.events import INSTALL_ID
from weirflow.sinks.keyed_table import KeyedTable
from weirflow.sources.captured import open_captured_log
from weirflow.sources.log import TopicLog
from weirflow.streaming.control import Batch, for_each_batch
from weirflow.streaming.monitor import Monitor
from weirflow.topics import APP_TOPIC

NOISY_SHARE_THRESHOLD = 0.004
# This sketch size bounds the estimation error at 3.5 / 8192, or 0.04%, of the total record count.
_MAX_TRACKED_IDS = 6_000
_MAX_CANDIDATES = 500
SUMMARY_SCHEMA = (
    "candidates array<struct<item:string,count:bigint>>, total_records bigint"
)


class NoisyInstalls(Monitor):
    """Tracks installs whose share of records, valid or not, exceeds `NOISY_SHARE_THRESHOLD`.

    The only state is a fixed-size frequent-items sketch. Each task builds a partial sketch, and
    the query merges these into the checkpointed one.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self._summary = KeyedTable(spark, f"{self.folder}/summary", SUMMARY_SCHEMA)

    def start(self, log: TopicLog, interval: str | None = None) -> StreamingQuery:
        install_id = parse_string_fields(col("msg_value").cast("string"), [INSTALL_ID])[
            INSTALL_ID
        ]
        most_frequent = expr(
            f"approx_top_k({INSTALL_ID}, {_MAX_CANDIDATES}, {_MAX_TRACKED_IDS})"
        )
        summary = (
            evaluate_once(log.stream(APP_TOPIC), INSTALL_ID, install_id)
            .filter(col(INSTALL_ID).isNotNull())
            .agg(most_frequent.alias("candidates"), count("*").alias("total_records"))
        )
        return for_each_batch(
            summary, self._publish, self.checkpoint, interval, "complete"
        )

    def read(self) -> DataFrame:
        """Return one row per noisy install, with its estimated record count and the exact total."""
        return (
            self._summary.read()
            .select(
                inline("candidates").alias(INSTALL_ID, "estimated_records"),
                "total_records",
            )
            .filter(
                col("estimated_records") > NOISY_SHARE_THRESHOLD * col("total_records")
            )
        )

    def _publish(self, batch: Batch) -> None:
        self._summary.replace(batch.rows, batch.number)


def approx_noisy_installs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect heavy-hitter installs in the stream using bounded memory."""
    return NoisyInstalls(spark, folder).catch_up(open_captured_log(spark, data_dir))
