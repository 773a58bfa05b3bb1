"""Tests for model behavior and data leakage."""

from datetime import timedelta

import pytest

from tests.support import plain
from tests.support.captures import make_dataframe
from tests.support.compare import count_values, collect_rows
from tests.support.rows import NOON, at, event, record, format_event_time
from weirflow.models import buyers, families, oddities, volume
from weirflow.operators.events import installs


def stored(spark, events):
    return make_dataframe(
        spark, "stored_events", [{**e, "row_id": n} for n, e in enumerate(events)]
    )


def test_features_exclude_events_after_first_day(spark):
    def make_history(install_id, **hour_offsets):
        times = {
            name: format_event_time(NOON + timedelta(hours=h))
            for name, h in hour_offsets.items()
        }
        return [
            event(
                appsflyer_id=install_id,
                event_name=name,
                event_time=time,
                event_revenue_usd="5",
            )
            for name, time in times.items()
        ]

    events_df = stored(
        spark,
        make_history("quiet", install=0, view_item=23)
        + make_history("buyer", install=0, view_item=23, purchase=24, add_to_cart=30)
        + make_history("too late", install=0, view_item=23, purchase=192, app_open=-1),
    )
    examples = collect_rows(
        buyers.build_first_day_examples(events_df, installs(events_df))
    )
    assert len(count_values(examples, *buyers.FEATURES)) == 1
    assert [row["appsflyer_id"] for row in examples if row["label"]] == ["buyer"]


def test_forecast_captures_daily_seasonality_and_uses_only_training_window(spark):
    start = at("2025-02-03")
    history = [start + timedelta(days=day, hours=18) for day in range(14)] * 40

    def run_forecast(times):
        records_df = make_dataframe(
            spark, "topic_log", [record(0, None, time=time) for time in times]
        )
        hourly_rows = collect_rows(
            volume.forecast_next_week(records_df, start, weeks=2)
        )
        return {row["hour_start"]: row["forecast"] for row in hourly_rows}

    expected = run_forecast(history)
    assert expected[at("2025-02-18 18:00")] > 10 * expected[at("2025-02-18 06:00")]
    out_of_window = [at("2025-02-18 06:00"), at("2025-02-02 23:59")] * 500
    assert run_forecast(history + out_of_window) == pytest.approx(expected)


def test_cluster_profile_reports_field_fill_rates(spark):
    mobile_messages = [dict.fromkeys("abcdef", 1)] * 30 + [
        dict.fromkeys("abcde", 1) | {"f": None}
    ] * 10
    server_messages = [dict.fromkeys("uvwxyz", "")] * 20
    records_df = make_dataframe(
        spark,
        "topic_log",
        [record(n, m) for n, m in enumerate(mobile_messages + server_messages)],
    )
    assignments_df, profile_df = families.cluster_messages_by_fields(
        records_df, families=2
    )
    assert sorted(count_values(assignments_df, "cluster_no").values()) == [20, 40]
    fill_rates = count_values(profile_df, "cluster_size", "field_name", "filled_share")
    assert fill_rates.keys() >= {(40, "a", 1.0), (40, "f", 0.75), (20, "z", 1.0)}


def test_anomalies_are_scored_per_app(spark, tmp_path):
    ios_event = event(bundle_id="first", app_id="id1", platform="ios")
    android_event = event(bundle_id="second", app_id="id2", platform="android")
    train_df = stored(spark, [ios_event, android_event] * 1_500)
    model = oddities.ValueFrequencyModel.learn(train_df, str(tmp_path / "model"))
    anomalous_event = ios_event | {"platform": "android"}
    unknown_app_event = ios_event | {"bundle_id": "new"}
    test_df = stored(
        spark, [ios_event, android_event, anomalous_event, unknown_app_event]
    )
    scored = plain.group_rows(
        collect_rows(model.score(test_df, ["row_id"])), lambda row: row["row_id"]
    )
    assert [scored[n][0]["is_unusual"] for n in range(4)] == [False, False, True, False]
    assert [scored[n][0]["is_known_app"] for n in range(4)] == [True, True, True, False]
    assert count_values(scored[2], "strangest_field", "strangest_value") == {
        ("platform", "android"): 1
    }
