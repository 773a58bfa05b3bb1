"""Check jobs that publish to or audit topics against pure-Python reference implementations."""

import json
from collections import Counter

import pytest

from tests.support import plain
from tests.support.compare import count_values
from weirflow.topics import APP_TOPIC


def frozen(value):
    """Convert a JSON value to a canonical, hashable form for comparison by content."""
    if isinstance(value, dict):
        return frozenset((name, frozen(child)) for name, child in value.items())
    if isinstance(value, list):
        return ("array", *map(frozen, value))
    return ("flag", value) if isinstance(value, bool) else value


@pytest.mark.job("collect_and_publish")
def test_accepted_requests_are_published_once_with_kafka_partitioning(capture, result):
    requests_by_id = {
        request["request_id"]: request
        for request in plain.get_accepted_requests(capture)
    }
    assert count_values(result, "request_id") == Counter(requests_by_id.keys())
    for row in result:
        request = requests_by_id[row["request_id"]]
        assert row["topic"] == request["path_name"]
        assert row["key_text"] == plain.get_message_key(request["content"])
        assert plain.parse_strict_object(row["value_text"]) == request["content"]
        assert row["partition_no"] == plain.get_partition_for_key(
            row["key_text"].encode(), 12
        )


@pytest.mark.job("unpublished_requests")
def test_requests_in_excess_of_matching_log_records_are_unpublished(capture, result):
    log_counts = Counter(
        (row["topic"], frozen(row["content"]))
        for row in plain.read_log_records(capture)
    )
    grouped_requests = plain.group_rows(
        plain.get_accepted_requests(capture),
        lambda request: (request["path_name"], frozen(request["content"])),
    )
    expected = Counter()
    for group_key, requests in grouped_requests.items():
        requests.sort(
            key=lambda request: (request["received_at"], request["request_id"])
        )
        for request in requests[log_counts[group_key] :]:
            expected[
                request["request_id"],
                group_key[0],
                request["received_at"],
                log_counts[group_key],
            ] += 1
    assert (
        count_values(result, "request_id", "path_name", "received_at", "log_copies")
        == expected
    )


@pytest.mark.job("republish_stored_rows")
def test_republished_messages_round_trip_to_stored_rows(capture, result):
    rows_by_id = {row.pop("row_id"): row for row in capture.rows("stored_events")}
    assert count_values(result, "row_id") == Counter(rows_by_id.keys())
    for message in result:
        row = {**rows_by_id[message["row_id"]], "legacy_source": None}
        non_null_fields = {
            name: value for name, value in row.items() if value is not None
        }
        assert json.loads(message["value_text"]) == non_null_fields
        assert message["field_count"] == len(non_null_fields)
        assert (message["topic"], message["key_text"]) == (
            APP_TOPIC,
            plain.get_message_key(row),
        )


@pytest.mark.job("repartition_topics")
def test_repartitioning_matches_kafka_partitioner_and_preserves_order(capture, result):
    source_columns = ("topic", "partition_no", "msg_offset")
    next_offsets, expected = Counter(), Counter()
    for row in sorted(capture.rows("topic_log"), key=plain.position):
        key, topic = row["msg_key"], row["topic"]
        partition = (
            row["partition_no"] % 32
            if key is None
            else plain.get_partition_for_key(key, 32)
        )
        expected[
            topic, *plain.position(row), partition, next_offsets[topic, partition]
        ] += 1
        next_offsets[topic, partition] += 1
    assert (
        count_values(result, *source_columns, "new_partition", "new_offset") == expected
    )


@pytest.mark.job("miskeyed_records")
def test_reports_records_whose_key_does_not_match_bundle_id(capture, result):
    keys = (
        (
            r["topic"],
            *plain.position(r),
            plain.decode_text(r["msg_key"]),
            plain.get_message_key(r["content"]),
        )
        for r in plain.read_log_records(capture)
        if r["content"] is not None
    )
    actual = count_values(
        result, "topic", "partition_no", "msg_offset", "key_text", "expected_key"
    )
    assert actual == Counter(row for row in keys if row[-2] != row[-1])
