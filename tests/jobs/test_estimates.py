"""Check that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import plain
from tests.support.captures import SCHEMAS
from tests.support.compare import count_values
from weirflow.topics import APP_TOPIC


def near(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


@pytest.mark.job("approx_active_installs")
def test_daily_and_weekly_active_installs(capture, result):
    events_by_date = plain.group_rows(
        plain.get_timestamped_events(capture), lambda row: row["at"].date()
    )
    assert count_values(result, "event_date") == Counter(events_by_date.keys())
    for row in result:
        for column, window_days in (("daily_active", 1), ("weekly_active", 7)):
            window_dates = (
                row["event_date"] - timedelta(days=days_ago)
                for days_ago in range(window_days)
            )
            active_ids = {
                event["appsflyer_id"]
                for day in window_dates
                for event in events_by_date.get(day, [])
            }
            assert row[column] == near(len(active_ids))


@pytest.mark.job("approx_column_cardinality")
def test_column_cardinality(capture, result):
    stored_events = capture.rows("stored_events")
    assert count_values(result, "column_name") == Counter(
        SCHEMAS["stored_events"].keys() - {"row_id"}
    )
    for column_stats in result:
        values = [
            value
            for row in stored_events
            if (value := row[column_stats["column_name"]]) is not None
        ]
        assert column_stats["non_null"] == len(values)
        assert column_stats["max_length"] == max(map(len, values), default=None)
        assert column_stats["distinct_estimate"] == near(len(set(values)))
        assert min(1, len(values)) <= column_stats["distinct_estimate"] <= len(values)


@pytest.mark.job("approx_message_sizes")
def test_message_size_quantiles(capture, result):
    non_null_records = (
        row for row in capture.rows("topic_log") if row["msg_value"] is not None
    )
    records_by_topic = plain.group_rows(non_null_records, lambda row: row["topic"])
    assert count_values(result, "topic", "permille") == Counter(
        (topic, permille)
        for topic in records_by_topic
        for permille in (500, 900, 990, 999)
    )
    for row in result:
        sizes = sorted(
            len(record["msg_value"]) for record in records_by_topic[row["topic"]]
        )
        min_rank = bisect_left(sizes, row["size_bytes"]) + 1
        max_rank = bisect_right(sizes, row["size_bytes"])
        tolerance = 1 + len(sizes) / 2000
        assert row["records"] == len(sizes)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sizes) * row["permille"] / 1000
            <= max_rank + tolerance
        )


@pytest.mark.job("approx_already_stored")
def test_membership_check_has_no_false_negatives_and_few_false_positives(
    capture, result
):
    stored_keys = set(map(plain.identity, capture.rows("stored_events")))
    valid_records, _ = plain.split_app_records(capture)
    key_by_position = {
        plain.position(row): plain.identity(row["content"]) for row in valid_records
    }
    assert Counter(map(plain.position, result)) == Counter(key_by_position.keys())
    positives = {
        key_by_position[plain.position(row)] for row in result if row["maybe_stored"]
    }
    negatives = {
        key_by_position[plain.position(row)]
        for row in result
        if not row["maybe_stored"]
    }
    assert not negatives & (stored_keys | positives)
    assert (
        len(positives - stored_keys)
        <= 5 + len((positives | negatives) - stored_keys) / 100
    )


@pytest.mark.job("approx_noisy_installs")
def test_heavy_hitter_installs(capture, result):
    payloads = (
        row["content"] or {} for row in plain.read_log_records(capture, APP_TOPIC)
    )
    counts = Counter(
        plain.field_text(payload.get("appsflyer_id")) for payload in payloads
    )
    del counts[None]
    total = counts.total()
    reported_ids = count_values(result, "appsflyer_id")
    assert all(
        reported_ids[install_id] == 1
        for install_id, n in counts.items()
        if n > 0.005 * total
    )
    for row in result:
        exact_count = counts[row["appsflyer_id"]]
        assert exact_count >= 0.003 * total
        assert abs(row["estimated_records"] - exact_count) <= 0.001 * total
        assert row["total_records"] == total
