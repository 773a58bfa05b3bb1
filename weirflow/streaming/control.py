"""Helpers for running streaming queries: triggers, checkpoints and state store configuration."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirflow.session import default_settings
from weirflow.sources.log import StartPosition, TopicLog
from weirflow.storage import StoragePath

# Late records are never dropped, so state is never evicted. Keep it on disk instead of the heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_CLUSTER_STATE_PARTITIONS = 200
_POLL_SECONDS = 1


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its `load_id` is globally unique and stable across replays."""

    rows: DataFrame
    number: int
    load_id: str


def start_query(
    writer: DataStreamWriter, checkpoint: str | None, interval: str | None = None
) -> StreamingQuery:
    """Start a query triggered every `interval` (e.g. '30 seconds'), or `availableNow` if unset."""
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a checkpointed query that calls `handler` per batch. Restarts replay a failed batch."""
    spark = stream.sparkSession
    # Batch IDs restart at 0 for each new checkpoint, so a unique load ID also needs a stream ID.
    checkpoint_path = StoragePath(spark, checkpoint)
    stream_id = (checkpoint_path / "stream-id.json").remember(lambda: uuid.uuid4().hex)
    previous_batch_ids = set((checkpoint_path / "offsets").names())

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        if str(batch_id) in previous_batch_ids:
            # Force evaluation: sinks skip existing loads, but Spark saves no state for unread batches.
            rows.write.format("noop").mode("append").save()
        handler(Batch(rows, batch_id, f"{stream_id}-{batch_id:08d}"))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    defaults = {
        **_ROCKSDB_STATE_STORE_CONFIG,
        "spark.sql.shuffle.partitions": _get_state_partition_count(spark),
    }
    # The query copies the session configuration at startup.
    with default_settings(spark, defaults):
        return start_query(writer, checkpoint, interval)


def await_any_termination(*queries: StreamingQuery) -> None:
    """Block until any query terminates, then stop the others and propagate its error, if any."""
    try:
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def resolve_initial_start_position(
    log: TopicLog, topics: Sequence[str], starting: StartPosition, checkpoint: str
) -> StartPosition:
    """Return `starting` as resolved on the checkpoint's first run, ignoring later changes."""

    def resolve_position() -> str | list:
        position = log.pin(topics, starting)
        return position if isinstance(position, str) else list(position.items())

    saved = StoragePath(log.spark, f"{checkpoint}/start-position.json").remember(
        resolve_position
    )
    return (
        saved
        if isinstance(saved, str)
        else {tuple(partition): offset for partition, offset in saved}
    )


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count, with room for cluster growth as it cannot change later."""
    context = spark.sparkContext
    min_partitions = (
        1 if context.master.startswith("local") else _MIN_CLUSTER_STATE_PARTITIONS
    )
    return max(context.defaultParallelism, min_partitions)
