"""Loader batch jobs: topic inspection, dry runs and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from weirflow.declarations import DeclaredTable, optional, required
from weirflow.functions.values import as_text
from weirflow.operators.records import records_as_text
from weirflow.operators.validation import (
    daily_route_totals,
    explain_rejects,
    required_probe,
    validate,
)
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sources.captured import open_captured_log, read_log, read_table
from weirflow.storage import new_run_folder
from weirflow.streaming.loader import Loader
from weirflow.topics import APP_EVENTS, APP_TOPIC, EVENT_KEY_FIELDS, QUARANTINE

PROBED_OPTIONAL_FIELDS = ("wifi", "event_value", "custom_data")
ITEM_EVENT = DeclaredTable(
    "item_event",
    (required("sku"), required("price", "FLOAT"), optional("level", "INTEGER")),
)


def scan_topic(
    spark: SparkSession, data_dir: str, topic: str = APP_TOPIC, method: str = "batch"
) -> DataFrame:
    """Read one topic with keys, values and headers as text, for inspection or export."""
    return records_as_text(
        open_captured_log(spark, data_dir).read(topic, method=method)
    )


def parse_and_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's log position, key, parsed fields and concatenated required fields."""
    table = APP_EVENTS.narrowed(*PROBED_OPTIONAL_FIELDS)
    return validate(read_log(spark, data_dir, APP_TOPIC), table).select(
        "partition_no",
        "msg_offset",
        as_text(col("msg_key")).alias("key_text"),
        *(f"fields.{name}" for name in (*EVENT_KEY_FIELDS, *PROBED_OPTIONAL_FIELDS)),
        required_probe(table).alias("required_fields"),
    )


def route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid app events per day, without writing anything."""
    return daily_route_totals(read_log(spark, data_dir, APP_TOPIC), APP_EVENTS)


def diagnose_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each app event was rejected; the quarantine table only has a generic reason."""
    return explain_rejects(read_log(spark, data_dir, APP_TOPIC), APP_EVENTS)


def validate_json_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the JSON in event_value against a small typed schema with required fields."""
    validated_df = validate(
        read_table(spark, data_dir, "stored_events"), ITEM_EVENT, "event_value"
    )
    fields = (f"fields.{name}" for name in ITEM_EVENT.field_names)
    return validated_df.select(
        "row_id", "event_name", *fields, col("is_good").alias("is_valid")
    )


def validate_and_route_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill copies of the app events and quarantine tables, and count their rows per sender."""
    warehouse = ParquetWarehouse(spark, output_dir or new_run_folder(spark, "backfill"))
    warehouse.copy_in(APP_EVENTS.name, read_table(spark, data_dir, "stored_events"))
    warehouse.copy_in(QUARANTINE.name, read_table(spark, data_dir, "stored_rejects"))
    Loader(warehouse, [APP_TOPIC]).backfill(open_captured_log(spark, data_dir))

    def count_rows_by_sender(table_name: str, sender_col: str) -> DataFrame:
        return (
            warehouse.read(table_name)
            .groupBy(
                lit(table_name).alias("table_name"), col(sender_col).alias("sender")
            )
            .agg(
                count_if(col("log_offset").isNull()).alias("rows_before"),
                count("log_offset").alias("rows_added"),
                count("*").alias("rows_after"),
            )
        )

    return count_rows_by_sender(APP_EVENTS.name, "bundle_id").unionByName(
        count_rows_by_sender(QUARANTINE.name, "path")
    )
