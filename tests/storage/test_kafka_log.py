"""Tests for Kafka connector options and calls. No broker is used; its address is a placeholder."""

import json

import pytest

from tests.support.captures import make_dataframe
from tests.support.compare import collect_rows
from tests.support.rows import event, record, make_request
from weirflow.operators.admission import build_accepted_messages, validate_requests
from weirflow.sources import kafka_log
from weirflow.sources.kafka_log import KafkaLog


class RecordingAdmin:
    def __init__(self):
        self.created = []

    def partition_counts(self):
        return {"news": 2, "sport": 1}

    def create(self, topics, partitions, replicas):
        self.created.append((topics, partitions, replicas))


@pytest.fixture
def admin(monkeypatch):
    fake_admin = RecordingAdmin()
    monkeypatch.setattr(KafkaLog, "admin", lambda log: fake_admin)
    return fake_admin


@pytest.fixture
def log(spark, admin):
    return KafkaLog(
        spark, "broker.example.com:9092", 500, 3, {"security.protocol": "SSL"}
    )


def test_stream_options_include_headers_and_batch_limits(log):
    assert log.stream_options(["news", "sport"], "latest") == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "news,sport",
        "includeHeaders": "true",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": str(kafka_log.RECORDS_PER_TASK),
    }
    assert "subscribePattern" in log.read_options([])


def test_internal_topics_are_not_listed(log, admin, monkeypatch):
    monkeypatch.setattr(
        admin, "partition_counts", lambda: {"_news": 2, "__offsets": 50}
    )
    assert log.partition_counts() == {"_news": 2}


def test_partitions_without_saved_offset_start_from_earliest(log):
    starting_offsets = log.stream_options(["news"], {("news", 1): 2**33})[
        "startingOffsets"
    ]
    assert json.loads(starting_offsets) == {"news": {"0": -2, "1": 2**33}}


def test_only_missing_topics_are_created(log, admin):
    assert log.create_topics(["news", "weather"], 12) == ["weather"]
    assert log.create_topics(["news"], 12) == []
    assert admin.created == [(["weather"], 12, 3)]


def test_replication_factor_is_passed_as_java_short(spark):
    replicas = kafka_log._optional_short(spark._jvm, 3)
    assert replicas.get() == 3
    assert not replicas.equals(spark._jvm.java.util.Optional.of(3))


def test_from_connector_maps_columns_to_log_schema(spark):
    expected = record(7, event(), headers=[{"key": "via", "value": b"relay"}])
    columns = "offset topic partition key value timestamp timestampType headers".split()
    kafka_df = make_dataframe(spark, "topic_log", [expected]).toDF(*columns)
    assert collect_rows(kafka_log.from_connector(kafka_df)) == [expected]


def test_to_connector_returns_keyed_messages_in_order(spark):
    requests_df = make_dataframe(
        spark, "collector_requests", [make_request(2, "{}"), make_request(1, event())]
    )
    messages = collect_rows(
        kafka_log.to_connector(
            build_accepted_messages(validate_requests(requests_df.coalesce(1)))
        )
    )
    assert list(messages[0]) == ["topic", "key", "value", "headers"]
    assert [message["key"] for message in messages] == [
        b'"com.example.a"',
        b'"no bundle id"',
    ]
