"""End-to-end ingestion: publish requests to the log, then load the log into tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from weirflow.declarations import DeclaredTable
from weirflow.frames import union_by_name
from weirflow.functions.headers import get_numeric_header
from weirflow.operators.admission import REQUEST_ID_HEADER
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sinks.warehouse import Warehouse
from weirflow.sources.captured import stream_requests, table_path
from weirflow.sources.file_log import FileLog
from weirflow.sources.log import TopicLog
from weirflow.storage import new_run_folder
from weirflow.streaming.collector import Collector
from weirflow.streaming.control import await_any_termination
from weirflow.streaming.loader import Loader
from weirflow.topics import (
    APP_TOPIC,
    DEFAULT_DECLARATIONS,
    DEFAULT_PARTITIONS,
    QUARANTINE,
    topic_to_table_name,
)


class IngestionPipeline:
    """A collector and a loader connected by a log, each with its own checkpoint in `folder`.

    The request ID is propagated to the loaded rows in a header, so every request can be traced.
    """

    def __init__(
        self,
        log: TopicLog,
        warehouse: Warehouse,
        folder: str,
        loaded_topics: Sequence[str] = (APP_TOPIC,),
        partitions: int = DEFAULT_PARTITIONS,
        declarations: Mapping[str, DeclaredTable] = DEFAULT_DECLARATIONS,
    ) -> None:
        self._log = log
        self._request_id = get_numeric_header(col("headers"), REQUEST_ID_HEADER)
        self._collector = Collector(log, f"{folder}/collector", partitions)
        trace_columns = {"request_id": self._request_id}
        self._loader = Loader(
            warehouse, loaded_topics, declarations, extra_columns=trace_columns
        )
        self._start_loader = partial(
            self._loader.start, log, f"{folder}/loader/checkpoint", "earliest"
        )

    def run(self, requests: DataFrame, interval: str | None = None) -> None:
        """Run the stages sequentially or, with `interval`, concurrently until either terminates."""
        collector_query = self._collector.start(requests, interval)
        try:
            if interval:
                await_any_termination(collector_query, self._start_loader(interval))
            else:
                collector_query.awaitTermination()
                self._start_loader().awaitTermination()
        finally:
            collector_query.stop()

    def outcomes(self, *stored_columns: str) -> DataFrame:
        """Return each request's outcome from the written outputs, plus `stored_columns` if stored.

        The outcome is invalid_path, invalid_body, published (to a topic that is not loaded), stored
        or quarantined.
        """
        warehouse = self._loader.warehouse
        loaded_topics = self._loader.topics

        def with_outcome(
            rows: DataFrame, outcome: Column | str, *columns: str
        ) -> DataFrame:
            return rows.select("request_id", lit(outcome).alias("outcome"), *columns)

        reason = col("reason")
        rejection_outcome = when(reason == "invalid_path", reason).otherwise(
            "invalid_body"
        )
        # Pass the topics explicitly so the log can prune the rest; a filter alone scans them all.
        unloaded_topics = sorted(self._log.partition_counts().keys() - loaded_topics)
        unloaded_records = self._log.batch(*unloaded_topics).filter(
            ~col("topic").isin(*loaded_topics)
        )
        loaded_tables = (
            warehouse.read(topic_to_table_name(topic)) for topic in loaded_topics
        )
        return union_by_name(
            with_outcome(self._collector.refused(), rejection_outcome),
            with_outcome(
                unloaded_records.withColumn("request_id", self._request_id), "published"
            ),
            with_outcome(warehouse.read(QUARANTINE.name), "quarantined"),
            *(with_outcome(rows, "stored", *stored_columns) for rows in loaded_tables),
        )


def ingest_end_to_end(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the ingestion pipeline on the captured requests and return each request's outcome."""
    folder = folder or new_run_folder(spark, "ingestion")
    log = FileLog(spark, f"{folder}/log")
    warehouse = ParquetWarehouse(spark, f"{folder}/tables")
    pipeline = IngestionPipeline(log, warehouse, folder)
    pipeline.run(stream_requests(spark, table_path(data_dir, "collector_requests")))
    return pipeline.outcomes("bundle_id", "event_name")
