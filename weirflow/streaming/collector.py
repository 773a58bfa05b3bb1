"""Streaming collector job that publishes incoming requests as keyed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from weirflow.frames import cached
from weirflow.operators import admission
from weirflow.sinks.keyed_table import KeyedTable
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sources.captured import stream_requests, table_path
from weirflow.sources.file_log import FileLog
from weirflow.sources.log import TopicLog
from weirflow.storage import new_run_folder
from weirflow.streaming.control import Batch, for_each_batch
from weirflow.streaming.repeats import deduplicate_stream
from weirflow.topics import ALLOWED_TOPICS, DEFAULT_PARTITIONS

REFUSED_REQUESTS_TABLE = "refusedrequests"
COUNTERS_SCHEMA = "hour_start timestamp, topic string, requests bigint, published bigint, total_fields bigint"


class Collector:
    """Deduplicates requests, publishes accepted ones, stores rejected ones and counts by hour."""

    def __init__(
        self, log: TopicLog, folder: str, partitions: int = DEFAULT_PARTITIONS
    ) -> None:
        self._log = log
        self._partitions = partitions
        self._checkpoint = f"{folder}/checkpoint"
        self._tables = ParquetWarehouse(log.spark, f"{folder}/tables")
        self._counters = KeyedTable(
            log.spark, f"{folder}/counters", COUNTERS_SCHEMA, _sum_counters
        )

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Create any missing topics and start processing the request stream."""
        self._log.create_topics(ALLOWED_TOPICS, self._partitions)
        validated = admission.validate_requests(_deduplicate_requests(requests))
        self._tables.ensure(
            REFUSED_REQUESTS_TABLE, admission.get_rejected_requests(validated).schema
        )
        return for_each_batch(validated, self._publish, self._checkpoint, interval)

    def counters(self) -> DataFrame:
        """Return counts of requests, published requests and their fields per hour and topic."""
        return self._counters.read()

    def refused(self) -> DataFrame:
        """Return the rejected requests with their rejection reasons."""
        return self._tables.read(REFUSED_REQUESTS_TABLE)

    def _publish(self, batch: Batch) -> None:
        with cached(batch.rows) as validated:
            self._tables.append(
                REFUSED_REQUESTS_TABLE,
                admission.get_rejected_requests(validated),
                batch.load_id,
            )
            self._log.publish(
                admission.build_accepted_messages(validated), batch.load_id
            )
            self._counters.upsert(
                admission.count_requests_by_hour(validated), batch.number
            )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id`, keeping only the columns the collector needs.

    Publishing joins a batch with its own aggregates. If the batch still contains its shuffle key,
    Spark uses the cache on only one side of the join and recomputes the other. To avoid this,
    `request_id` is replaced with a copy after deduplication.
    """
    projected = requests.select(
        "request_id",
        col("request_id").alias("id_copy"),
        "received_at",
        "path_name",
        "body",
    )
    deduplicated = deduplicate_stream(projected, "request_id").drop("request_id")
    return deduplicated.withColumnRenamed("id_copy", "request_id")


def _sum_counters(counters: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("requests", "published", "total_fields")
    )
    return counters.groupBy("hour_start", "topic").agg(*sums)


def collect_and_publish_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the collector on a stream of requests and return its hourly counters."""
    folder = folder or new_run_folder(spark, "collector")
    collector = Collector(FileLog(spark, f"{folder}/log"), folder)
    requests = stream_requests(spark, table_path(data_dir, "collector_requests"))
    collector.start(requests).awaitTermination()
    return collector.counters()
