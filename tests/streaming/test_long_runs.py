"""Tests for state size and batch size limits in long-running streams."""

from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.captures import Capture
from tests.support.compare import (
    assert_tables_equal,
    count_values,
    collect_rows,
    get_shuffled_columns,
)
from tests.support.rows import at, event, make_order_change, record
from tests.support.running import run_concurrently
from weirflow.definitions import load_sql_definition
from weirflow.jobs import get_all_jobs
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sources.captured import open_captured_log
from weirflow.storage import write_by_value
from weirflow.streaming import late_records, steps
from weirflow.streaming.loader import Loader
from weirflow.streaming.noisy_installs import approx_noisy_installs
from weirflow.streaming.purchases import stream_match_purchases
from weirflow.streaming.repeats import deduplicate_within_partitions
from weirflow.topics import APP_TOPIC, PLAY_TOPIC, QUARANTINE


def limit_step_size(spark, monkeypatch, records_per_step):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(steps, "STEP_RECORDS_PER_CORE", records_per_step / num_cores)


def test_deduplication_state_has_one_key_per_distinct_valid_event(
    spark, feed, tmp_path
):
    messages = [event(), event(), event(event_name="other"), "{}", "{}"]
    feed.add(
        topic_log=[record(offset, message) for offset, message in enumerate(messages)]
    )
    loader = Loader(
        ParquetWarehouse(spark, f"{tmp_path}/tables"), [APP_TOPIC], drop_retries=True
    )
    query = loader.start(
        open_captured_log(spark, str(feed)), f"{tmp_path}/checkpoint", "earliest"
    )
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [2]
    assert loader.warehouse.read(QUARANTINE.name).count() == 2


def test_hot_key_is_deduplicated_within_partitions_before_shuffle(spark):
    skewed_df = spark.range(0, 20_000, 1, 4).selectExpr("if(id < 3, id, 7) AS key")
    assert count_values(deduplicate_within_partitions(skewed_df, "key"), "key") == {
        0: 1,
        1: 1,
        2: 1,
        7: 4,
    }


def test_backlog_is_committed_incrementally(spark, feed, tmp_path, monkeypatch):
    limit_step_size(spark, monkeypatch, 2)
    for offsets in ([9, 2**40, 1], [5, 3, 7]):
        feed.add(topic_log=[record(offset, "{}") for offset in offsets])
    processed_offsets = []

    def process_step(step):
        processed_offsets.append(sorted(count_values(step.rows, "msg_offset")))
        if len(processed_offsets) == 2:
            raise ConnectionError("An outage, made up for the test")

    def run_stream():
        stream_df = open_captured_log(spark, str(feed)).stream(in_offset_order=True)
        steps.for_each_step(
            stream_df, process_step, str(tmp_path / "checkpoint")
        ).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert processed_offsets == [[1, 3], [5, 7], [5, 7], [9, 2**40]]


def test_offset_ordered_jobs_match_sql_definition_when_run_in_steps(
    spark, captures, monkeypatch
):
    capture = captures["awkward"]
    jobs = ["stream_late_records", "stream_reject_streaks"]
    limit_step_size(spark, monkeypatch, len(capture.rows("topic_log")) / 2.5)
    futures = run_concurrently(
        spark,
        lambda session, job: get_all_jobs()[job](session, str(capture)).toArrow(),
        jobs,
    )
    for job in jobs:
        assert_tables_equal(
            futures[job].result(), capture.query(load_sql_definition(job))
        )


def make_out_of_order_log():
    """Build a log with randomly late records.

    Offset 1,100 has a far-future timestamp, so every subsequent record in its partition is late.
    """
    rng = Random(1)
    start_time = at("2025-02-01 12:00")
    rows = []
    for offset in range(1_500):
        minutes = (
            10**6 if offset == 1_100 else offset - rng.choice([0, 0, 0, 12, 13, 40])
        )
        rows.append(
            record(
                offset,
                {"n": offset},
                partition=offset % 2,
                time=start_time + timedelta(minutes=minutes),
            )
        )
    return rng.sample(rows, len(rows))


def route_in_two_steps(spark, base_dir, monkeypatch):
    """Verify the late and on-time outputs and return whether each step shuffled or copied messages."""
    rows = make_out_of_order_log()
    original_append_routed = ParquetWarehouse.append_routed
    data_movement = []
    capture = Capture.create(base_dir / "capture", topic_log=rows)

    def spy_append_routed(warehouse, table, side_table, routed_df, load_id):
        is_copied = any((base_dir / "checkpoint").rglob("*.parquet"))
        data_movement.append(
            {
                "shuffled": "msg_value" in get_shuffled_columns(routed_df),
                "copied": is_copied,
            }
        )
        original_append_routed(warehouse, table, side_table, routed_df, load_id)

    monkeypatch.setattr(ParquetWarehouse, "append_routed", spy_append_routed)
    limit_step_size(spark, monkeypatch, len(rows) / 1.5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    router = late_records.LatenessRouter(session, str(base_dir))
    late_df = router.catch_up(open_captured_log(session, str(capture)))
    expected = capture.query(load_sql_definition("stream_late_records"))
    assert_tables_equal(late_df.select(expected.column_names).toArrow(), expected)
    columns = ("msg_offset", "msg_value")
    assert count_values(late_df, *columns) + count_values(
        router.timely(), *columns
    ) == count_values(rows, *columns)
    return data_movement


def test_small_backlog_does_not_shuffle_or_copy_messages(spark, tmp_path, monkeypatch):
    data_movement = route_in_two_steps(spark, tmp_path, monkeypatch)
    assert data_movement == [{"shuffled": False, "copied": False}] * 2


def test_large_backlog_is_copied_without_shuffle(spark, tmp_path, monkeypatch):
    def write_with_shuffle_check(df, column, path):
        assert "msg_value" not in get_shuffled_columns(df)
        write_by_value(df, column, path)

    monkeypatch.setattr(steps, "write_by_value", write_with_shuffle_check)
    monkeypatch.setattr(steps, "MAX_STEPS_WITHOUT_COPY", 1)
    data_movement = route_in_two_steps(spark, tmp_path, monkeypatch)
    assert data_movement == [{"shuffled": False, "copied": True}] * 2


def test_watermarks_over_broadcast_limit_return_same_rows_via_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(late_records, "MAX_BROADCAST_CLOCK_BYTES", -1)
    data_movement = route_in_two_steps(spark, tmp_path, monkeypatch)
    assert data_movement == [{"shuffled": True, "copied": False}] * 2


def test_purchase_matching_prunes_day_partitions_and_cleans_up_scratch_tables(
    spark, feed, tmp_path
):
    def list_scratch_tables():
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("weirflow/scratch/*")
        )

    initial_scratch_tables = list_scratch_tables()
    state_dir = tmp_path / "matches"
    purchase = event(
        event_name="purchase", platform="android", event_value='{"order_id":"order-1"}'
    )
    timestamps = [at("2025-02-01 12:00"), at("2025-02-10 23:30")]
    feed.add(
        topic_log=[
            record(offset, purchase, time=timestamp)
            for offset, timestamp in enumerate(timestamps)
        ]
    )
    stream_match_purchases(spark, str(feed), str(state_dir))
    # Corrupt the out-of-range day partition so that the job fails if it reads it.
    for file in min(state_dir.glob("notices/day_no=*")).glob("*.parquet"):
        file.write_bytes(b"damaged")
    feed.add(
        topic_log=[
            record(0, make_order_change(), PLAY_TOPIC, time=at("2025-02-11 00:30"))
        ]
    )
    matches_df = stream_match_purchases(spark, str(feed), str(state_dir))
    assert count_values(matches_df, "msg_offset", "confirmations") == {
        (0, 0): 1,
        (1, 1): 1,
    }
    assert list_scratch_tables() == initial_scratch_tables


def test_finds_noisy_installs_when_cardinality_exceeds_sketch_capacity(
    spark, feed, tmp_path
):
    exact_counts = Counter()
    for batch in range(3):
        install_ids = (
            ["loud"] * 500
            + ["quiet"] * 40
            + [f"once-{batch}-{n}" for n in range(20_000)]
        )
        install_ids[::150] = ["steady"] * len(install_ids[::150])
        ids_with_offsets = enumerate(install_ids, exact_counts.total())
        feed.add(
            topic_log=[
                record(n, {"appsflyer_id": install_id})
                for n, install_id in ids_with_offsets
            ]
        )
        exact_counts.update(install_ids)
        heavy_hitters = collect_rows(
            approx_noisy_installs(spark, str(feed), str(tmp_path / "summary"))
        )
    assert {row["appsflyer_id"] for row in heavy_hitters} == {"loud", "steady"}
    for row in heavy_hitters:
        assert row["total_records"] == exact_counts.total()
        assert (
            abs(row["estimated_records"] - exact_counts[row["appsflyer_id"]])
            <= 0.0005 * exact_counts.total()
        )
