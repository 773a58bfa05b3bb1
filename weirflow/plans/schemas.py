"""Jobs that keep sink table schemas in sync with their declarations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirflow.operators import schemas
from weirflow.operators.validation import good_rows, validate
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sources.captured import (
    resolve_output_folder,
    read_declaration,
    read_log,
    read_log_repartitioned,
    read_table,
)
from weirflow.storage import new_run_folder, write_and_read
from weirflow.topics import ALLOWED_TOPICS, APP_EVENTS, APP_TOPIC

logger = logging.getLogger(__name__)


def _read_declarations_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "declared_columns"),
        read_table(spark, data_dir, "catalog_columns"),
    )


def parse_schema_from_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parse schema for each declared table: field names, types and nullability."""
    return schemas.build_parse_schemas(read_table(spark, data_dir, "declared_columns"))


def migration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables to create and the columns to add in each database, as a dry run."""
    return schemas.plan_migration(*_read_declarations_and_catalog(spark, data_dir))


def reconcile_schemas(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the catalog that results from creating missing tables and adding missing columns."""
    reconciled_df = write_and_read(
        schemas.reconcile_catalog(*_read_declarations_and_catalog(spark, data_dir)),
        folder or new_run_folder(spark, "reconciled-catalog"),
    )
    if logger.isEnabledFor(logging.INFO):
        _log_added_columns(reconciled_df.filter(col("action") == "added"))
    return reconciled_df


def _log_added_columns(added_df: DataFrame) -> None:
    if added_df.isEmpty():
        logger.info("No table lacks a column")
    for row in added_df.select(
        "database_name", "table_name", "column_name"
    ).toLocalIterator():
        logger.info("Table %s.%s has the new column %s", *row)


def unapplied_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift from the declarations that reconciliation does not resolve."""
    return schemas.find_unresolved_drift(
        *_read_declarations_and_catalog(spark, data_dir)
    )


def topic_table_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each topic to its table and report the records that have no table declaration yet."""
    declared_df = read_table(spark, data_dir, "declared_columns")
    return schemas.map_topics(read_log(spark, data_dir), declared_df, ALLOWED_TOPICS)


def evolve_stored_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Evolve the schema of a copy of the stored events and append the log's valid records.

    Return non-null counts per column for the existing and appended rows.
    """
    table = read_declaration(spark, data_dir, APP_EVENTS.name)
    input_tables = ("declared_columns", "stored_events", "topic_log")
    warehouse = ParquetWarehouse(
        spark, resolve_output_folder(spark, data_dir, folder, "evolved", *input_tables)
    )
    warehouse.copy_in(table.name, read_table(spark, data_dir, "stored_events"))
    added_columns = warehouse.reconcile(table)
    if table.fields:
        records_df = read_log_repartitioned(spark, data_dir, APP_TOPIC)
        warehouse.append(table.name, good_rows(validate(records_df, table)), "log")
    if missing_columns := warehouse.reconcile(table):
        raise RuntimeError(
            f"Table {table.name} did not keep its new columns {missing_columns}"
        )
    return schemas.count_non_nulls_before_and_after(
        warehouse.read(table.name), "row_id", added_columns
    )
