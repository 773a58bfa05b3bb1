import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support.compare import count_values
from tests.support.rows import NOON, make_order_change, record
from weirflow.declarations import DeclaredTable, optional, required
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sources.captured import open_captured_log
from weirflow.sources.file_log import FileLog
from weirflow.streaming.control import await_any_termination
from weirflow.streaming.loader import PROGRESS_TABLE, Loader
from weirflow.topics import PLAY_TOPIC, PLAY_TRANSACTIONS, QUARANTINE

TOPIC = "page-views"
PAGE_VIEWS_TABLE = DeclaredTable(
    "pageviews", (required("page"), optional("seconds", "INTEGER"))
)


class FailingQuarantineWarehouse(ParquetWarehouse):
    def append(self, table, df, load_id):
        if table == QUARANTINE.name:
            raise ConnectionError("The quarantine is down")
        super().append(table, df, load_id)


def make_page_views(*offsets, partition=0):
    """Build page view records that are valid at even offsets and invalid at odd offsets."""
    valid = {"page": "home", "seconds": 3}
    invalid = {"seconds": 3}
    return [
        record(offset, invalid if offset % 2 else valid, TOPIC, partition)
        for offset in offsets
    ]


def make_loader(warehouse, table=PAGE_VIEWS_TABLE, **options):
    return Loader(warehouse, [TOPIC], {table.name: table}, **options)


def assert_offsets_loaded(warehouse, *offsets):
    for table, remainder in ((PAGE_VIEWS_TABLE.name, 0), (QUARANTINE.name, 1)):
        expected = Counter(offset for offset in offsets if offset % 2 == remainder)
        assert count_values(warehouse.read(table), "log_offset") == expected


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def drain(spark, feed, tmp_path):
    def run(loader, checkpoint="checkpoint", **start_options):
        log = open_captured_log(spark, str(feed))
        loader.start(
            log, str(tmp_path / checkpoint), **start_options
        ).awaitTermination()

    return run


def test_first_start_skips_backlog_and_restarts_resume_from_checkpoint(
    feed, warehouse, drain
):
    feed.add(topic_log=make_page_views(1, 2))
    drain(make_loader(warehouse))
    assert_offsets_loaded(warehouse)
    feed.add(topic_log=make_page_views(3, 4) + make_page_views(0, partition=1))
    drain(make_loader(warehouse))
    drain(make_loader(warehouse), starting="earliest")
    assert_offsets_loaded(warehouse, 0, 3, 4)


def test_loads_exactly_once_after_crash_between_writes(
    spark, feed, warehouse, drain, tmp_path
):
    feed.add(topic_log=make_page_views(0, 1, 2))
    with pytest.raises(StreamingQueryException, match="The quarantine is down"):
        drain(
            make_loader(FailingQuarantineWarehouse(spark, str(tmp_path / "tables"))),
            starting="earliest",
        )
    assert_offsets_loaded(warehouse, 0, 2)
    feed.add(topic_log=make_page_views(3, 4))
    drain(make_loader(warehouse))
    assert_offsets_loaded(warehouse, 0, 1, 2, 3, 4)


def test_loads_new_file_with_old_modification_time(feed, warehouse, drain):
    feed.add(topic_log=make_page_views(0))
    drain(make_loader(warehouse), starting="earliest")
    feed.add(topic_log=make_page_views(1))
    os.utime(feed.path("topic_log") / "part-1.parquet", (1, 1))
    drain(make_loader(warehouse))
    assert_offsets_loaded(warehouse, 0, 1)


def test_added_column_is_populated_for_new_rows_only(feed, warehouse, drain):
    feed.add(topic_log=make_page_views(0))
    drain(
        make_loader(warehouse, PAGE_VIEWS_TABLE.without("seconds")), starting="earliest"
    )
    feed.add(topic_log=make_page_views(2))
    drain(make_loader(warehouse))
    assert count_values(
        warehouse.read(PAGE_VIEWS_TABLE.name), "log_offset", "seconds"
    ) == {(0, None): 1, (2, 3): 1}


def test_valid_and_invalid_records_can_load_in_separate_queries(feed, warehouse, drain):
    feed.add(topic_log=make_page_views(0, 1, 2, 3))
    drain(make_loader(warehouse, keep=col("is_good")), "good", starting="earliest")
    drain(make_loader(warehouse, keep=~col("is_good")), "bad", starting={(TOPIC, 0): 2})
    assert_offsets_loaded(warehouse, 0, 2, 3)


def test_deduplicates_on_typed_values_and_keeps_all_invalid_records(
    spark, feed, warehouse
):
    equivalent_timestamps = ["2025-02-10T12:00:00Z", "2025-02-10T13:00:00+01:00"]
    timestamps = [
        *equivalent_timestamps,
        "2025-02-10T12:00:00.000001Z",
        "never",
        "never",
    ]
    changes = (make_order_change(changed_at=timestamp) for timestamp in timestamps)
    feed.add(
        topic_log=[
            record(offset, change, PLAY_TOPIC) for offset, change in enumerate(changes)
        ]
    )
    Loader(warehouse, drop_retries=True).backfill(open_captured_log(spark, str(feed)))
    stored_counts = count_values(warehouse.read(PLAY_TRANSACTIONS.name), "changed_at")
    assert stored_counts == {NOON: 1, NOON.replace(microsecond=1): 1}
    assert count_values(warehouse.read(QUARANTINE.name), "log_offset") == {3: 1, 4: 1}


def test_loads_backlog_in_bounded_batches(spark, feed, warehouse, tmp_path):
    for offset in (0, 3):
        feed.add(topic_log=make_page_views(offset, offset + 1, offset + 2))
    log = FileLog(spark, str(feed.path("topic_log")), max_batch_bytes=1)
    loader = make_loader(warehouse, report_progress=True)
    loader.start(log, str(tmp_path / "checkpoint"), "earliest").awaitTermination()
    progress = count_values(
        warehouse.read(PROGRESS_TABLE), "good_rows", "bad_rows", "last_offsets"
    )
    assert progress == {(2, 1, '{"0":2}'): 1, (1, 2, '{"0":5}'): 1}


def test_backfill_is_idempotent_and_logs_undeclared_topics(
    spark, feed, warehouse, caplog
):
    feed.add(
        topic_log=[
            *make_page_views(0, 1),
            record(0, {}, "gossip"),
            record(0, {}, "bad-data-table"),
        ]
    )
    for _ in range(2):
        loader = Loader(
            warehouse,
            declarations={
                PAGE_VIEWS_TABLE.name: PAGE_VIEWS_TABLE,
                QUARANTINE.name: QUARANTINE,
            },
        )
        loader.backfill(open_captured_log(spark, str(feed)))
    assert_offsets_loaded(warehouse, 0, 1)
    assert "Topic gossip has no declared table: 1 records left" in caplog.messages


def test_requesting_undeclared_topic_raises_before_creating_tables(warehouse):
    with pytest.raises(KeyError, match="pageviews"):
        Loader(warehouse, [TOPIC]).reconcile()
    assert warehouse.tables() == []


def test_active_queries_process_new_records_and_stop_when_one_fails(
    spark, feed, warehouse, tmp_path
):
    def start_query(sink, checkpoint):
        log = open_captured_log(spark, str(feed))
        return make_loader(sink).start(
            log, str(tmp_path / checkpoint), "earliest", "100 milliseconds"
        )

    feed.add(topic_log=make_page_views(0))
    healthy_query = start_query(warehouse, "healthy")
    try:
        healthy_query.processAllAvailable()
        feed.add(topic_log=make_page_views(1))
        healthy_query.processAllAvailable()
        assert_offsets_loaded(warehouse, 0, 1)
        failing_query = start_query(
            FailingQuarantineWarehouse(spark, str(tmp_path / "other")), "failing"
        )
        with pytest.raises(StreamingQueryException):
            await_any_termination(healthy_query, failing_query)
        assert not healthy_query.isActive
    finally:
        healthy_query.stop()
