"""Parquet-backed topic log, used for topic archives and deployments without a broker."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    when,
)

from weirflow.frames import create_local_dataframe
from weirflow.offsets import PARTITION_COLUMNS, at_or_after, collect_offsets
from weirflow.operators.ordering import number_rows, slice_by_quantiles
from weirflow.operators.records import assign_partitions_by_key
from weirflow.sources.files import default_batch_bytes, stream_files
from weirflow.sources.log import (
    LOG_SCHEMA,
    StartPosition,
    TopicLog,
    validate_start_position,
)
from weirflow.storage import StoragePath

logger = logging.getLogger(__name__)

_TIMESTAMP_TYPE_CREATE_TIME = 0


class FileLog(TopicLog):
    """A topic log stored in a single Parquet file or a directory tree of Parquet files.

    Each append is atomic and idempotent, and adds one folder partitioned by topic and partition.
    Supports concurrent readers but only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_batch_bytes: int | None = None
    ) -> None:
        self.spark = spark
        self._root = StoragePath(spark, path)
        self._max_batch_bytes = max_batch_bytes or default_batch_bytes(spark)
        self._ends: dict[tuple[str, int], int] = {}
        self._scanned_for_ends: set[str] = set()

    def batch(self, *topics: str, extra_columns: str = "") -> DataFrame:
        """Read all records in the topics. `extra_columns` is DDL for additional stored columns."""
        schema = f"{LOG_SCHEMA}, {extra_columns}" if extra_columns else LOG_SCHEMA
        if not topics or not self._is_all_appended():
            return _filter_topics(self._scan([str(self._root)], schema), topics)
        records = self.spark.read.schema(f"{schema}, topic_name string").parquet(
            str(self._root)
        )
        partition_filter = col("topic_name").isin(*topics) | col("topic_name").isNull()
        return _filter_topics(
            records.filter(partition_filter).drop("load", "topic_name", "partition"),
            topics,
        )

    def stream(
        self,
        *topics: str,
        starting: StartPosition = "earliest",
        in_offset_order: bool = False,
    ) -> DataFrame:
        # Files are not ordered by offset, so an ordered batch must include all available files.
        # `for_each_step` then splits the batch by offset.
        max_bytes = None if in_offset_order else self._max_batch_bytes
        records = _filter_topics(
            stream_files(self.spark, str(self._root), LOG_SCHEMA, max_bytes), topics
        )
        start_position = self.pin(topics, starting)
        return (
            records
            if start_position == "earliest"
            else records.filter(at_or_after(start_position))
        )

    def pin(self, topics: Sequence[str], starting: StartPosition) -> StartPosition:
        if validate_start_position(starting) != "latest":
            return starting
        end_offsets = self.end_offsets().items()
        return {
            (topic, partition_no): end
            for (topic, partition_no), end in end_offsets
            if not topics or topic in topics
        }

    def end_offsets(self) -> dict[tuple[str, int], int]:
        """Return each partition's exclusive end offset, scanning only files not seen before."""
        if self._root.is_file():
            paths = {str(self._root)}
        else:
            paths = {f"{self._root}/{name}" for name in self._root.names()}
        if new_paths := sorted(paths - self._scanned_for_ends):
            new_offsets = collect_offsets(
                self._scan(new_paths, LOG_SCHEMA), F.max("msg_offset") + 1
            )
            for partition, end in new_offsets.items():
                self._ends[partition] = max(end, self._ends.get(partition, end))
            self._scanned_for_ends.update(new_paths)
        return dict(self._ends)

    def partition_counts(self) -> dict[str, int]:
        """Return the partition count for each created topic."""
        folder = self._root / "_topics"
        topic_configs = ((folder / name).read_json() for name in folder.names())
        return {config["name"]: config["partitions"] for config in topic_configs}

    def create_topics(self, topics: Sequence[str], partitions: int) -> list[str]:
        if partitions < 1:
            raise ValueError(f"A topic needs at least one partition, not {partitions}")
        self._root.make_folder()
        created = []
        for topic in topics:
            config_path = self._root / f"_topics/topic-{quote(topic, safe='')}.json"
            if config_path.create_json({"name": topic, "partitions": partitions}):
                logger.info("Created topic %s with %d partitions", topic, partitions)
                created.append(topic)
        return created

    def publish(self, messages: DataFrame, load_id: str) -> None:
        partition_count = self._partitions_of_topic()
        # One row per partition; `collect_offsets` limits the number of partitions.
        end_offsets = create_local_dataframe(
            messages.sparkSession,
            [(*partition, end) for partition, end in self.end_offsets().items()],
            "topic string, partition_no int, end_offset bigint",
        )
        partitioned = assign_partitions_by_key(
            messages, partition_count, otherwise_by="sequence"
        )
        sliced = slice_by_quantiles(partitioned, "sequence", measured_on=messages)
        numbered = number_rows(sliced, PARTITION_COLUMNS, ["sequence"], "place")
        offset = coalesce("end_offset", lit(0)) + col("place") - 1
        unknown_topic_error = raise_error(concat(lit("No such topic: "), "topic"))
        records = numbered.join(
            broadcast(end_offsets), list(PARTITION_COLUMNS), "left"
        ).select(
            *PARTITION_COLUMNS,
            when(partition_count.isNull(), unknown_topic_error)
            .otherwise(offset)
            .alias("msg_offset"),
            "msg_key",
            "msg_value",
            "msg_time",
            lit(_TIMESTAMP_TYPE_CREATE_TIME).alias("timestamp_type"),
            "headers",
        )
        self.append(records, load_id)

    def append(self, records: DataFrame, load_id: str) -> None:
        """Append records that already have partitions and offsets assigned."""
        # Partition by copies of the two columns so that the originals stay in the data files.
        partition_columns = {
            "topic_name": col("topic"),
            "partition": col("partition_no"),
        }
        writer = records.withColumns(partition_columns).write.partitionBy(
            *partition_columns
        )
        (self._root / f"load={load_id}").create_once(writer.parquet)

    def _is_all_appended(self) -> bool:
        """Return whether all files use the topic-partitioned layout written by `append`."""
        return all(name.startswith("load=") for name in self._root.names())

    def _scan(self, paths: Sequence[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _partitions_of_topic(self) -> Column:
        topic = col("topic")
        counts = [
            when(topic == name, count)
            for name, count in self.partition_counts().items()
        ]
        return coalesce(*counts, lit(None).cast("int"))


def _filter_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    return records.filter(col("topic").isin(*topics)) if topics else records
