"""Table maintenance jobs. Each writes to its own output folder and leaves its input unchanged."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from weirflow.functions.values import readable_time
from weirflow.operators import repair, upkeep
from weirflow.operators.validation import flatten, validate
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sinks.warehouse import DIVERTED_COLUMN, Warehouse
from weirflow.sources.captured import resolve_output_folder, read_log, read_table
from weirflow.storage import StoragePath, materialize, new_run_folder, write_and_read
from weirflow.topics import APP_EVENTS, APP_TOPIC, EVENT_KEY_FIELDS, QUARANTINE


def dedupe_stored_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rewrite the stored events without the duplicates caused by retries and replayed batches."""
    folder = folder or new_run_folder(spark, "deduplicated")
    stored_df = read_table(spark, data_dir, "stored_events")
    counts_df = write_and_read(
        upkeep.count_duplicates(stored_df).drop("event"), f"{folder}/copies"
    )
    deduped_df = write_and_read(
        upkeep.filter_by_row_ids(stored_df, counts_df), f"{folder}/{APP_EVENTS.name}"
    )
    return deduped_df.select("row_id", *EVENT_KEY_FIELDS, "event_source").join(
        counts_df, "row_id"
    )


def retry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that differ between duplicates and what deduplication would discard."""
    stored_df = read_table(spark, data_dir, "stored_events")
    conflicts_df = upkeep.count_duplicates(stored_df).filter(col("variants") > 1)
    return upkeep.conflicts_by_column(
        stored_df, materialize(conflicts_df, "conflicting-events")
    )


def recover_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover backfill values from the log for rows that predate newly declared columns."""
    stored_df = read_table(spark, data_dir, "stored_events")
    return upkeep.recover_added_values(
        read_log(spark, data_dir, APP_TOPIC), stored_df, APP_EVENTS
    )


def merge_events(records_df: DataFrame, warehouse: Warehouse, load_id: str) -> None:
    """Insert the events missing from the destination table. Existing rows are not updated."""
    warehouse.reconcile(APP_EVENTS)
    new_events_df = upkeep.unseen_events(records_df, warehouse.read(APP_EVENTS.name))
    warehouse.append(APP_EVENTS.name, new_events_df, load_id)


def merge_new_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the log into a copy of the stored events twice; the second merge is a no-op."""
    warehouse = ParquetWarehouse(spark, folder or new_run_folder(spark, "merged"))
    warehouse.copy_in(APP_EVENTS.name, read_table(spark, data_dir, "stored_events"))
    for _ in range(2):
        merge_events(read_log(spark, data_dir, APP_TOPIC), warehouse, uuid.uuid4().hex)
    return warehouse.read(APP_EVENTS.name).select(
        when(col("row_id").isNull(), "inserted").otherwise("stored").alias("origin"),
        col("row_id").alias("old_row_id"),
        *EVENT_KEY_FIELDS,
        "event_source",
    )


def repair_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Repair events quarantined only for misplaced fields and load them into the destination.

    The remaining rejects are written to a new quarantine table. A second repair pass verifies
    that it contains no repairable rows.
    """
    input_tables = ("stored_events", "stored_rejects")
    warehouse = ParquetWarehouse(
        spark, resolve_output_folder(spark, data_dir, folder, "repaired", *input_tables)
    )
    stored_df = read_table(spark, data_dir, "stored_events")
    warehouse.copy_in(APP_EVENTS.name, stored_df)
    warehouse.reconcile(APP_EVENTS)

    bundle_ids_df = materialize(repair.usual_bundle_ids(stored_df), "usual-bundle-ids")
    repair_results_df = repair.repair_rejects(
        read_table(spark, data_dir, "stored_rejects"), bundle_ids_df
    )
    warehouse.append(
        APP_EVENTS.name, repair.get_repaired_rows(repair_results_df), "repaired"
    )
    warehouse.copy_in(QUARANTINE.name, repair.get_remaining_rejects(repair_results_df))

    second_pass_df = repair.repair_rejects(
        warehouse.read(QUARANTINE.name), bundle_ids_df
    )
    if not second_pass_df.filter("repaired").isEmpty():
        raise RuntimeError("The remaining quarantine holds rows that could be repaired")
    return repair_results_df.select("reject.row_id", "repaired", *EVENT_KEY_FIELDS)


def release_quarantine(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    optional_columns: Sequence[str] = ("app_id",),
) -> DataFrame:
    """Revalidate quarantined events with `optional_columns` no longer required.

    Valid events are written with all declared columns; the rest go to a new quarantine table.
    """
    table = APP_EVENTS.relaxed(*optional_columns)
    rejects_df = read_table(spark, data_dir, "stored_rejects")
    reject_row_id = col("row_id").alias("reject_row_id")
    folder = resolve_output_folder(
        spark, data_dir, folder, "released", "stored_rejects"
    )
    required_columns = StoragePath(spark, f"{folder}/_required.json").remember(
        lambda: table.required_names
    )
    if required_columns != table.required_names:
        raise FileExistsError(
            f"{folder} holds a release that requires {required_columns}; name a new one"
        )
    warehouse = ParquetWarehouse(spark, folder)
    warehouse.reconcile(table, rejects_df.select(reject_row_id).schema)
    warehouse.ensure(QUARANTINE.name, rejects_df.schema)

    reject_struct = when(~col("is_good"), struct(*rejects_df.columns)).alias(
        DIVERTED_COLUMN
    )
    routed_df = flatten(
        validate(rejects_df, table, "json_data_string"), reject_struct, reject_row_id
    )
    warehouse.append_routed(table.name, QUARANTINE.name, routed_df, "released")
    return warehouse.read(table.name).select("reject_row_id", *EVENT_KEY_FIELDS)


def typed_events_by_day(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Convert the string-typed events into a typed table partitioned by date.

    A rerun overwrites only the partitions it writes. Rows with an unparseable event time are
    written unconverted to the side table `unreadable`.
    """
    folder = folder or new_run_folder(spark, "typed")
    stored_df = read_table(spark, data_dir, "stored_events")
    has_valid_time = readable_time(col("event_time")).isNotNull()
    typed_df = upkeep.with_typed_columns(stored_df.filter(has_valid_time))
    # Rebalance to avoid small files and to split skewed dates across tasks.
    _overwrite_date_partitions(
        typed_df.hint("rebalance", "event_date"), f"{folder}/events"
    )
    unparseable_df = stored_df.filter(~has_valid_time).withColumn(
        "event_date", lit("unknown")
    )
    _overwrite_date_partitions(unparseable_df, f"{folder}/unreadable")
    return (
        spark.read.schema(typed_df.schema)
        .parquet(f"{folder}/events")
        .select(
            "row_id",
            "event_date",
            "event_at",
            "install_at",
            "bundle_id",
            "event_name",
            "revenue_usd",
            "wifi",
            "is_retargeting",
        )
    )


def _overwrite_date_partitions(df: DataFrame, path: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(path)


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON of stored purchases and explode it into one typed row per line item."""
    return upkeep.explode_purchase_lines(read_table(spark, data_dir, "stored_events"))
