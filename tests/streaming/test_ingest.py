"""Tests that every ingested request has an outcome, using synthetic valid and malformed requests."""

import re

import pytest

from tests.support.captures import make_dataframe
from tests.support.compare import count_values, get_physical_plan
from tests.support.rows import event, make_order_change, record, make_request
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sources.captured import stream_requests
from weirflow.sources.file_log import FileLog
from weirflow.streaming.ingest import IngestionPipeline
from weirflow.topics import APP_TOPIC, PLAY_TOPIC


@pytest.fixture
def log(spark, tmp_path):
    return FileLog(spark, f"{tmp_path}/log")


@pytest.fixture
def ingest(spark, log, feed, tmp_path):
    """Provide a function that adds requests, drains both stages and returns the outcomes."""

    def run(*requests):
        feed.add(collector_requests=requests)
        pipeline = IngestionPipeline(
            log, ParquetWarehouse(spark, f"{tmp_path}/tables"), str(tmp_path)
        )
        pipeline.run(stream_requests(spark, str(feed.path("collector_requests"))))
        return pipeline.outcomes("event_name")

    return run


def test_outcomes_query_prunes_partitions_of_loaded_topic(ingest):
    outcomes_df = ingest(
        make_request(1, event()), make_request(2, make_order_change(), PLAY_TOPIC)
    )
    (partition_filters,) = re.findall(
        r"PartitionFilters: (.*topic_name.*)", get_physical_plan(outcomes_df)
    )
    assert PLAY_TOPIC in partition_filters and APP_TOPIC not in partition_filters
    assert count_values(outcomes_df, "request_id", "outcome") == {
        (1, "stored"): 1,
        (2, "published"): 1,
    }


def test_duplicate_and_malformed_requests_have_one_outcome_each(ingest):
    assert ingest().isEmpty()
    invalid_requests = [make_request(1, None), make_request(2, event(), "elsewhere")]
    assert count_values(ingest(*invalid_requests), "outcome") == {
        "invalid_body": 1,
        "invalid_path": 1,
    }
    requests = [
        *invalid_requests,
        make_request(3, event()),
        make_request(4, "{}"),
        make_request(None, "{}", PLAY_TOPIC),
    ]
    assert count_values(
        ingest(*requests, *requests), "request_id", "outcome", "event_name"
    ) == {
        (1, "invalid_body", None): 1,
        (2, "invalid_path", None): 1,
        (3, "stored", "app_open"): 1,
        (4, "quarantined", None): 1,
        (None, "published", None): 1,
    }


def test_other_topics_in_shared_log_count_as_published(spark, log, ingest):
    log.create_topics(["news"], 1)
    log.append(make_dataframe(spark, "topic_log", [record(0, "{}", "news")]), "earlier")
    assert count_values(ingest(make_request(1, event())), "outcome") == {
        "stored": 1,
        "published": 1,
    }
