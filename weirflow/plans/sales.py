"""Jobs that load app store notifications into the sales ledger."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from weirflow.offsets import POSITION_COLUMNS
from weirflow.operators import sales
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sinks.warehouse import Warehouse
from weirflow.sources.captured import read_log
from weirflow.storage import new_run_folder, scratch_tables

LEDGER_TABLE = "store_ledger"
INVALID_NOTIFICATIONS_TABLE = "unusable_notices"


def merge_notifications_into_ledger(
    records_df: DataFrame, warehouse: Warehouse
) -> None:
    """Idempotently insert new bookings into the ledger and quarantine invalid records.

    Existing bookings are never updated, even if an earlier notification for the same state
    arrives late.
    """
    with scratch_tables(records_df.sparkSession) as materialize:
        notifications_df = materialize(
            sales.parse_notifications(records_df), "store-notices"
        )
        invalid_df = notifications_df.filter("NOT is_usable").select(
            *POSITION_COLUMNS, "raw_text"
        )
        for table, df, join_keys in (
            (LEDGER_TABLE, sales.build_bookings(notifications_df), sales.BOOKING_KEY),
            (INVALID_NOTIFICATIONS_TABLE, invalid_df, POSITION_COLUMNS),
        ):
            warehouse.ensure(table, df.schema)
            new_df = df.join(
                warehouse.read(table).select(*join_keys), list(join_keys), "left_anti"
            )
            warehouse.append(table, new_df, uuid.uuid4().hex)


def book_store_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load both stores' purchases and refunds into one ledger and return daily sales per app."""
    warehouse = ParquetWarehouse(spark, folder or new_run_folder(spark, "sales"))
    merge_notifications_into_ledger(
        read_log(spark, data_dir, *sales.STORE_TOPICS), warehouse
    )
    return sales.daily_sales(warehouse.read(LEDGER_TABLE))
