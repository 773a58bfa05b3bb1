"""Tests for collector micro-batch processing, using synthetic valid and malformed requests."""

import pytest

from tests.support.compare import count_values, collect_rows
from tests.support.rows import event, make_request
from weirflow.sources.captured import stream_requests
from weirflow.sources.file_log import FileLog
from weirflow.streaming.collector import Collector
from weirflow.topics import APP_TOPIC


@pytest.fixture
def log(spark, tmp_path):
    return FileLog(spark, f"{tmp_path}/log")


@pytest.fixture
def collector(log, tmp_path):
    return Collector(log, f"{tmp_path}/collector", partitions=1)


@pytest.fixture
def collect(spark, collector, feed):
    """Provide a function that adds requests, drains the stream and returns its last progress."""

    def run(*requests):
        feed.add(collector_requests=requests)
        query = collector.start(
            stream_requests(spark, str(feed.path("collector_requests")))
        )
        query.awaitTermination()
        return query.lastProgress

    return run


def test_batch_is_computed_once_for_all_outputs(collect):
    progress = collect(
        make_request(1, event()), make_request(2, event()), make_request(3, "[]")
    )
    (state,) = progress.stateOperators
    assert state.numRowsUpdated == 3
    assert state.numStateStoreInstances == state.numShufflePartitions


def test_deduplicates_requests_including_null_ids_and_bodies(collect, collector, log):
    requests = [
        make_request(7, event()),
        make_request(None, event()),
        make_request(8, None),
        make_request(9, "", "x"),
    ]
    collect(*requests, *requests)
    collect()
    collect(*requests, make_request(-1, "{}"))

    records = collect_rows(log.batch().orderBy("msg_offset"))
    ids = [(row["msg_offset"], row["headers"][0]["value"]) for row in records]
    assert ids == [(0, None), (1, b"7"), (2, b"-1")]
    rejected_df = collector.refused()
    assert rejected_df.columns == [
        "request_id",
        "received_at",
        "path_name",
        "body",
        "reason",
    ]
    assert count_values(rejected_df, "request_id", "reason") == {
        (8, "no_body"): 1,
        (9, "invalid_path"): 1,
    }
    counters = count_values(
        collector.counters(), "topic", "requests", "published", "total_fields"
    )
    assert counters == {(APP_TOPIC, 4, 3, 10): 1, ("other", 1, 0, 0): 1}
