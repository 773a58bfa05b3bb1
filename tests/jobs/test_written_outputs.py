"""Tests for the output that batch jobs write to disk, in addition to the rows they return."""

import logging

import pytest

from tests.support.captures import Capture
from tests.support.compare import count_values, collect_rows
from tests.support.rows import ADDED_COLUMNS, NOON, event, record
from weirflow.operators.schemas import reconcile_catalog
from weirflow.plans import loading, schemas, upkeep
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sources.captured import read_table
from weirflow.topics import APP_EVENTS, QUARANTINE

ENVELOPED_MESSAGE = (
    '{"data": {"appsflyerId": "mended", "app_id": "id1", "event_name": "install", '
    '"event_time": "", "city": "Bern"}}'
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_reject = {
        "error_reason": "Required fields are missing",
        "path": "",
        "event_time": NOON.date(),
    }
    capture = Capture.create(
        tmp_path_factory.mktemp("small"),
        stored_events=[
            event(row_id=1, city="Oslo", legacy_source="import"),
            event(row_id=2, city="Rome"),
            event(row_id=3, event_time="soon"),
        ],
        stored_rejects=[
            {**base_reject, "row_id": 1, "json_data_string": ENVELOPED_MESSAGE},
            {**base_reject, "row_id": 2, "json_data_string": "{"},
        ],
        topic_log=[
            record(0, event(city="Riga")),
            record(1, event(event_name="new", gdpr_applies=True)),
            record(2, "[]"),
        ],
    )
    return str(capture)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


def test_backfill_adds_new_columns_and_preserves_undeclared_column(
    spark, data_dir, folder
):
    loading.validate_and_route_batch(spark, data_dir, folder)
    stored_df = ParquetWarehouse(spark, folder).read(APP_EVENTS.name)
    assert stored_df.columns[-6:] == list(ADDED_COLUMNS)
    assert count_values(stored_df, "legacy_source", "gdpr_applies") == {
        ("import", None): 1,
        (None, "true"): 1,
        (None, None): 3,
    }


def test_merge_inserts_only_new_events_with_all_declared_columns(
    spark, data_dir, folder
):
    upkeep.merge_new_events(spark, data_dir, folder)
    inserted_df = (
        ParquetWarehouse(spark, folder).read(APP_EVENTS.name).filter("row_id IS NULL")
    )
    assert count_values(inserted_df, "event_name", "gdpr_applies") == {
        ("new", "true"): 1
    }


def test_deduplicated_table_keeps_first_occurrences_with_all_columns(
    spark, data_dir, folder
):
    upkeep.dedupe_stored_events(spark, data_dir, folder)
    deduped_df = spark.read.parquet(f"{folder}/{APP_EVENTS.name}").orderBy("row_id")
    assert collect_rows(deduped_df) == collect_rows(
        read_table(spark, data_dir, "stored_events").filter("row_id <> 2")
    )


def test_repaired_rows_move_from_quarantine_to_destination(spark, data_dir, folder):
    upkeep.repair_quarantine(spark, data_dir, folder)
    warehouse = ParquetWarehouse(spark, folder)
    repaired_df = warehouse.read(APP_EVENTS.name).filter("row_id IS NULL")
    value_counts = count_values(repaired_df, "appsflyer_id", "bundle_id", "city")
    assert value_counts == {("mended", "com.example.a", "Bern"): 1}
    assert count_values(
        warehouse.read(QUARANTINE.name), "row_id", "json_data_string"
    ) == {(2, "{"): 1}


def test_every_quarantined_row_is_either_released_or_kept_unchanged(
    spark, captures, folder
):
    edge_case_capture = captures["awkward"]
    released_ids = count_values(
        upkeep.release_quarantine(spark, str(edge_case_capture), folder),
        "reject_row_id",
    )
    remaining_rows = collect_rows(
        ParquetWarehouse(spark, folder).read(QUARANTINE.name).orderBy("row_id")
    )
    assert remaining_rows == [
        row
        for row in edge_case_capture.rows("stored_rejects")
        if row["row_id"] not in released_ids
    ]


def test_rerun_overwrites_daily_partitions_and_unparseable_rows(
    spark, data_dir, folder
):
    upkeep.typed_events_by_day(spark, data_dir, folder)
    assert count_values(
        upkeep.typed_events_by_day(spark, data_dir, folder), "row_id"
    ) == {1: 1, 2: 1}
    assert spark.read.parquet(f"{folder}/events/event_date=2025-02-10").count() == 2
    assert count_values(spark.read.parquet(f"{folder}/unreadable"), "row_id") == {3: 1}


def test_schema_reconciliation_logs_new_columns_and_is_idempotent(
    spark, captures, folder, caplog
):
    edge_case_dir = str(captures["awkward"])
    with caplog.at_level(logging.INFO, "weirflow"):
        reconciled_df = schemas.reconcile_schemas(spark, edge_case_dir, folder)
    assert "Table shouting.appsflyers2s has the new column bundle_id" in caplog.messages
    catalog_df = spark.read.parquet(folder).withColumnRenamed("column_no", "ordinal")
    rerun_rows = collect_rows(
        reconcile_catalog(
            read_table(spark, edge_case_dir, "declared_columns"), catalog_df
        )
    )
    assert count_values(rerun_rows, "action").keys() == {"kept"}
    assert count_values(rerun_rows, *reconciled_df.columns[:-1]) == count_values(
        reconciled_df, *reconciled_df.columns[:-1]
    )
