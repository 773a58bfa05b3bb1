"""Storage-agnostic interface for the partitioned log between the collector and the loader."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from weirflow.offsets import Offsets

LOG_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, msg_key binary, msg_value binary, "
    "msg_time timestamp, timestamp_type int, headers array<struct<key:string,value:binary>>"
)

StartPosition = Literal["earliest", "latest"] | Offsets


class TopicLog(ABC):
    """Topics of keyed records, read as DataFrames with the schema `LOG_SCHEMA`.

    An empty topic selection means all topics.
    """

    spark: SparkSession

    def read(self, *topics: str, method: str = "stream") -> DataFrame:
        """Read the topics from the earliest offset. `method` is `batch` or `stream`."""
        if method == "batch":
            return self.batch(*topics)
        if method == "stream":
            return self.stream(*topics)
        raise ValueError(f"The read method must be 'batch' or 'stream', not {method!r}")

    @abstractmethod
    def batch(self, *topics: str) -> DataFrame:
        """Read all records currently in the topics."""

    @abstractmethod
    def stream(
        self,
        *topics: str,
        starting: StartPosition = "earliest",
        in_offset_order: bool = False,
    ) -> DataFrame:
        """Stream records from `starting`. Partitions without an offset start at the earliest.

        With `in_offset_order`, each partition's offsets are ordered across batches.
        """

    def pin(self, topics: Sequence[str], starting: StartPosition) -> StartPosition:
        """Resolve `starting` to a position that is stable across stream restarts."""
        return validate_start_position(starting)

    @abstractmethod
    def partition_counts(self) -> dict[str, int]:
        """Return the partition count for each created topic."""

    @abstractmethod
    def create_topics(self, topics: Sequence[str], partitions: int) -> list[str]:
        """Create any missing topics and return their names. Existing topics are unchanged."""

    @abstractmethod
    def publish(self, messages: DataFrame, load_id: str) -> None:
        """Append (topic, msg_key, msg_value, msg_time, headers, sequence) rows, partitioned by key.

        `sequence` is a unique counter that orders the messages; `load_id` identifies the batch.
        `messages` may be evaluated twice, so cache it if it is expensive to compute.
        """


def validate_start_position(starting: StartPosition) -> StartPosition:
    if isinstance(starting, str) and starting not in ("earliest", "latest"):
        raise ValueError(
            f"Start at 'earliest', 'latest' or given offsets, not {starting!r}"
        )
    return starting
