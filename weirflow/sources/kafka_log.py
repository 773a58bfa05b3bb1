"""Kafka-backed topic log. Requires the org.apache.spark:spark-sql-kafka-0-10_2.13 package."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirflow.sources.log import StartPosition, TopicLog, validate_start_position

logger = logging.getLogger(__name__)

# Maps log column names to Kafka connector column names.
CONNECTOR_COLUMNS = {
    "topic": "topic",
    "partition_no": "partition",
    "msg_offset": "offset",
    "msg_key": "key",
    "msg_value": "value",
    "msg_time": "timestamp",
    "timestamp_type": "timestampType",
    "headers": "headers",
}
RECORDS_PER_TASK = 100_000
_EARLIEST_OFFSET = -2
_NON_INTERNAL_TOPICS_PATTERN = "(?!__).+"


class KafkaAdmin:
    """Manages topics through the Java AdminClient bundled with the connector."""

    def __init__(self, spark: SparkSession, client_settings: Mapping[str, str]) -> None:
        self._jvm = spark._jvm
        self._settings = dict(client_settings)

    def partition_counts(self) -> dict[str, int]:
        """Return the partition count for each existing topic."""
        with self._client() as client:
            names = client.listTopics().names().get()
            descriptions = client.describeTopics(names).allTopicNames().get()
            return {
                name: descriptions[name].partitions().size() for name in descriptions
            }

    def create(
        self, topics: Sequence[str], partitions: int, replicas: int | None = None
    ) -> None:
        """Create topics. `replicas` defaults to the cluster's default replication factor."""
        optional = self._jvm.java.util.Optional
        replication_factor = (
            optional.empty()
            if replicas is None
            else _optional_short(self._jvm, replicas)
        )
        new_topic = self._jvm.org.apache.kafka.clients.admin.NewTopic
        topic_specs = [
            new_topic(name, optional.of(partitions), replication_factor)
            for name in topics
        ]
        with self._client() as client:
            client.createTopics(topic_specs).all().get()

    @contextmanager
    def _client(self) -> Iterator[Any]:
        client = self._jvm.org.apache.kafka.clients.admin.AdminClient.create(
            self._settings
        )
        try:
            yield client
        finally:
            client.close()


@dataclass(frozen=True)
class KafkaLog(TopicLog):
    """A topic log on the `bootstrap_servers` cluster. `client_settings` configures TLS, SASL, etc.

    Reads are split into tasks by offset range, so a skewed partition does not delay a batch.
    Publishing is at-least-once and preserves message order only within a task.
    """

    spark: SparkSession
    bootstrap_servers: str
    max_batch_records: int | None = None
    replicas: int | None = None
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def batch(self, *topics: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.read_options(topics))
        return from_connector(reader.load())

    def stream(
        self,
        *topics: str,
        starting: StartPosition = "earliest",
        in_offset_order: bool = False,
    ) -> DataFrame:
        options = self.stream_options(topics, starting)
        return from_connector(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def partition_counts(self) -> dict[str, int]:
        counts = self.admin().partition_counts().items()
        return {
            name: count
            for name, count in counts
            if re.fullmatch(_NON_INTERNAL_TOPICS_PATTERN, name)
        }

    def create_topics(self, topics: Sequence[str], partitions: int) -> list[str]:
        admin = self.admin()
        existing = admin.partition_counts()
        missing = [topic for topic in topics if topic not in existing]
        if missing:
            admin.create(missing, partitions, self.replicas)
            logger.info(
                "Created topics %s with %d partitions", ", ".join(missing), partitions
            )
        return missing

    def publish(self, messages: DataFrame, load_id: str) -> None:
        to_connector(messages).write.format("kafka").options(
            **self.client_options()
        ).save()

    def admin(self) -> KafkaAdmin:
        return KafkaAdmin(self.spark, self._all_client_settings())

    def client_options(self) -> dict[str, str]:
        return {
            f"kafka.{name}": value
            for name, value in self._all_client_settings().items()
        }

    def read_options(self, topics: Sequence[str]) -> dict[str, str]:
        options = self.client_options()
        options["includeHeaders"] = "true"
        options["maxRecordsPerPartition"] = str(RECORDS_PER_TASK)
        if topics:
            options["subscribe"] = ",".join(topics)
        else:
            options["subscribePattern"] = _NON_INTERNAL_TOPICS_PATTERN
        return options

    def stream_options(
        self, topics: Sequence[str], starting: StartPosition
    ) -> dict[str, str]:
        cores = self.spark.sparkContext.defaultParallelism
        return {
            **self.read_options(topics),
            "startingOffsets": self._starting_offsets(
                topics, validate_start_position(starting)
            ),
            "maxOffsetsPerTrigger": str(
                self.max_batch_records or cores * RECORDS_PER_TASK
            ),
        }

    def _all_client_settings(self) -> dict[str, str]:
        return {**self.client_settings, "bootstrap.servers": self.bootstrap_servers}

    def _starting_offsets(self, topics: Sequence[str], starting: StartPosition) -> str:
        if isinstance(starting, str):
            return starting
        # The connector requires an offset for every subscribed partition.
        return json.dumps(
            {
                topic: {
                    partition_no: starting.get((topic, partition_no), _EARLIEST_OFFSET)
                    for partition_no in range(count)
                }
                for topic, count in self.admin().partition_counts().items()
                if not topics or topic in topics
            }
        )


def from_connector(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the log schema."""
    return records.select(
        *(col(old).alias(new) for new, old in CONNECTOR_COLUMNS.items())
    )


def to_connector(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. The producer assigns partitions by key."""
    columns = ("topic", "msg_key", "msg_value", "headers")
    ordered = messages.sortWithinPartitions("sequence")
    return ordered.select(
        *(col(name).alias(CONNECTOR_COLUMNS[name]) for name in columns)
    )


def _optional_short(jvm: Any, value: int) -> Any:
    # A Py4J round trip turns a Short into an Integer, so build it inside a Java list.
    mapper = jvm.com.fasterxml.jackson.databind.ObjectMapper()
    short_list_type = mapper.getTypeFactory().constructFromCanonical(
        "java.util.List<java.lang.Short>"
    )
    return mapper.readValue(f"[{value}]", short_list_type).stream().findFirst()
