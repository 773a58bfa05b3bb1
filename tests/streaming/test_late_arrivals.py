"""Late-arriving records correct the results of earlier runs."""

from datetime import timedelta

import pytest

from tests.support.compare import count_values
from tests.support.rows import NOON, event, make_order_change, record, format_event_time
from weirflow.sources.captured import open_captured_log
from weirflow.streaming.late_records import LatenessRouter
from weirflow.streaming.purchases import stream_match_purchases
from weirflow.streaming.reject_streaks import stream_reject_streaks
from weirflow.streaming.sessions import stream_sessions
from weirflow.streaming.silences import stream_silent_senders
from weirflow.topics import PLAY_TOPIC


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def deliver(spark, feed, tmp_path):
    def run(job, *records):
        feed.add(topic_log=records)
        return job(spark, str(feed), str(tmp_path / "state"))

    return run


def test_late_event_merges_sessions_and_duplicate_is_ignored(deliver):
    def make_event_record(offset, minute):
        return record(
            offset, event(event_time=format_event_time(minutes_after_noon(minute)))
        )

    assert count_values(
        deliver(stream_sessions, make_event_record(0, 0), make_event_record(1, 60)),
        "events",
    ) == {1: 2}
    merged_df = deliver(
        stream_sessions, make_event_record(2, 30), make_event_record(3, 60)
    )
    assert count_values(merged_df, "session_start", "session_end", "events") == {
        (NOON, minutes_after_noon(60), 3): 1
    }


def test_late_record_retracts_inactivity_gap(deliver):
    boundary_records = record(0, None), record(
        1, None, time=minutes_after_noon(24 * 60)
    )
    assert count_values(
        deliver(stream_silent_senders, *boundary_records), "silent_from"
    ) == {NOON: 1}
    assert deliver(
        stream_silent_senders, record(2, None, time=minutes_after_noon(12 * 60))
    ).isEmpty()


def test_confirmations_match_within_one_hour_inclusive_across_runs(deliver):
    def make_confirmation(offset, minute):
        return record(
            offset,
            make_order_change(order_id="o"),
            PLAY_TOPIC,
            time=minutes_after_noon(minute),
        )

    purchase = event(
        event_name="purchase", platform="android", event_value={"order_id": "o"}
    )
    columns = ("confirmations", "first_confirmed_at")
    first_run_df = deliver(
        stream_match_purchases, record(0, purchase), make_confirmation(0, -60.001)
    )
    assert count_values(first_run_df, *columns) == {(0, None): 1}
    second_run_df = deliver(
        stream_match_purchases, make_confirmation(1, 60), make_confirmation(2, -60)
    )
    assert count_values(second_run_df, *columns) == {(2, minutes_after_noon(-60)): 1}


def test_reject_streak_extends_across_runs_until_same_sender_recovers(deliver):
    columns = ("first_offset", "last_offset", "records", "recovered")
    assert deliver(stream_reject_streaks, record(0, {}), record(1, {})).isEmpty()
    ongoing_df = deliver(
        stream_reject_streaks, record(2, event(), key='"other"'), record(9, {})
    )
    assert count_values(ongoing_df, *columns) == {(0, 9, 3, False): 1}
    recovered_df = deliver(stream_reject_streaks, record(10, event()))
    assert count_values(recovered_df, *columns) == {(0, 9, 3, True): 1}


def test_partition_watermark_persists_across_runs_without_dropping_records(
    spark, feed, tmp_path
):
    def route(*records):
        feed.add(topic_log=records)
        router = LatenessRouter(spark, str(tmp_path / "state"))
        return router.catch_up(open_captured_log(spark, str(feed))), router.timely()

    route(record(0, "first", time=minutes_after_noon(11)))
    late_df, on_time_df = route(
        record(1, "late"),
        record(2, "just in time", time=minutes_after_noon(1)),
        record(0, "apart", partition=1),
    )
    assert count_values(late_df, "msg_value", "late_seconds") == {(b"late", 660): 1}
    assert count_values(on_time_df, "msg_value") == {
        b"first": 1,
        b"just in time": 1,
        b"apart": 1,
    }
