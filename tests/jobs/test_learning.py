"""Tests for the ML jobs: counts must be exact and predictions must beat a naive baseline."""

import math
from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import pytest

from tests.support import plain
from tests.support.compare import count_values
from tests.support.rows import at
from weirflow.topics import APP_TOPIC

with_large_capture = pytest.mark.parametrize("capture", ["large"], indirect=True)

HOURS = [at("2025-02-03") + timedelta(hours=hour) for hour in range(4 * 168)]
LEARNING_HOURS = HOURS[:-168]
FORECAST_HOURS = HOURS[-168:]


def count_by_topic_and_hour(capture):
    return Counter(
        (row["topic"], row["msg_time"].replace(minute=0, second=0, microsecond=0))
        for row in capture.rows("topic_log")
    )


def filled_names(capture):
    return {
        plain.position(row): frozenset(
            name for name, value in row["content"].items() if value is not None
        )
        for row in plain.read_log_records(capture, APP_TOPIC)
        if row["content"] is not None
    }


def sum_squared_distances(shapes):
    """Return the sum of squared distances of binary field-presence vectors from their centroid."""
    field_counts = Counter(name for shape in shapes for name in shape)
    return sum(count * (1 - count / len(shapes)) for count in field_counts.values())


@pytest.mark.job("predict_later_buyers")
def test_installs_are_labelled_by_purchases_after_first_day(capture, result):
    expected = Counter()
    events_by_install = plain.group_rows(
        plain.get_timestamped_events(capture), lambda row: row["appsflyer_id"]
    )
    for install_id, events in events_by_install.items():
        install_time = min(
            (e["at"] for e in events if e["event_name"] == "install"), default=None
        )
        if install_time and date(2025, 1, 6) <= install_time.date() <= date(
            2025, 1, 31
        ):
            purchase_delays = (
                e["at"] - install_time for e in events if e["event_name"] == "purchase"
            )
            has_purchase = any(
                timedelta(hours=24) <= delay < timedelta(hours=192)
                for delay in purchase_delays
            )
            expected[
                install_id, install_time.date() >= date(2025, 1, 22), has_purchase
            ] += 1
    assert count_values(result, "appsflyer_id", "is_test", "label") == expected
    assert all(0 <= row["score"] <= 1 for row in result)


@with_large_capture
@pytest.mark.job("predict_later_buyers")
def test_holdout_auc_meets_threshold(result):
    holdout_by_label = plain.group_rows(
        (row for row in result if row["is_test"]), lambda row: row["label"]
    )
    auc = fmean(
        (buyer["score"] > non_buyer["score"])
        + (buyer["score"] == non_buyer["score"]) / 2
        for buyer in holdout_by_label[True]
        for non_buyer in holdout_by_label[False]
    )
    assert auc >= 0.65


@pytest.mark.job("forecast_topic_volume")
def test_every_hour_in_horizon_has_actual_and_forecast(capture, result):
    counts = count_by_topic_and_hour(capture)
    topics = {topic for topic, hour in counts if HOURS[0] <= hour < FORECAST_HOURS[0]}
    assert count_values(result, "topic", "hour_start", "actual") == Counter(
        (topic, hour, counts[topic, hour])
        for topic in topics
        for hour in FORECAST_HOURS
    )
    assert all(0 <= row["forecast"] < math.inf for row in result)


@with_large_capture
@pytest.mark.job("forecast_topic_volume")
def test_forecast_beats_mean_baseline(capture, result):
    counts = count_by_topic_and_hour(capture)
    training_mean = fmean(counts[APP_TOPIC, hour] for hour in LEARNING_HOURS)
    forecast_rows = [row for row in result if row["topic"] == APP_TOPIC]
    actual = [row["actual"] for row in forecast_rows]
    error = math.dist(actual, [row["forecast"] for row in forecast_rows])
    assert error <= 0.75 * math.dist(actual, [training_mean] * len(forecast_rows))


@pytest.mark.job("cluster_message_shapes")
def test_every_json_object_is_clustered_by_shape(capture, result):
    shapes = filled_names(capture)
    assert count_values(
        result, "partition_no", "msg_offset", "filled_fields"
    ) == Counter((*position, len(shape)) for position, shape in shapes.items())
    assignments = {(shapes[plain.position(row)], row["cluster_no"]) for row in result}
    assert len(assignments) == len(set(shapes.values()))
    assert {cluster_id for _, cluster_id in assignments} <= set(range(8))


@pytest.mark.parametrize("capture", ["sample", "large"], indirect=True)
@pytest.mark.job("cluster_message_shapes")
def test_within_cluster_variance_is_well_below_total_variance(capture, result):
    shapes = filled_names(capture)
    clusters = plain.group_rows(result, lambda row: row["cluster_no"]).values()
    within_cluster_sse = sum(
        sum_squared_distances([shapes[plain.position(row)] for row in rows])
        for rows in clusters
    )
    assert within_cluster_sse <= 0.6 * sum_squared_distances(list(shapes.values()))


@pytest.mark.job("score_unusual_messages")
def test_every_valid_record_gets_anomaly_score(capture, result):
    valid_records, _ = plain.split_app_records(capture)
    assert Counter(map(plain.position, result)) == Counter(
        map(plain.position, valid_records)
    )
    assert all(0 <= row["score"] < math.inf for row in result)
