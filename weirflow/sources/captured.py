"""Readers for a folder of captured tables, each a Parquet file or folder named NAME.parquet.

topic_log           topic log records
collector_requests  POST requests received by the collector, including duplicate captures
stored_events       the destination table for app events
stored_rejects      the quarantine table
checkpoint_offsets  offset ranges planned and committed by past streaming queries
declared_columns    declared table schemas, one row per column
catalog_columns     actual schemas in the sink databases, one row per column
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirflow.declarations import DeclaredTable
from weirflow.frames import repartition_if_few_splits
from weirflow.offsets import POSITION_COLUMNS
from weirflow.operators.schemas import declarations_from_df
from weirflow.sources.file_log import FileLog
from weirflow.sources.files import default_batch_bytes, stream_files
from weirflow.storage import resolve_folder_for_inputs

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, path_name string, remote_ip string, body string"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def resolve_output_folder(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    purpose: str,
    *input_tables: str,
) -> str:
    """Resolve the output folder for a one-off job on `input_tables`; see `resolve_folder_for_inputs`."""
    return resolve_folder_for_inputs(
        spark, folder, purpose, *(table_path(data_dir, t) for t in input_tables)
    )


def open_captured_log(spark: SparkSession, data_dir: str) -> FileLog:
    return FileLog(spark, table_path(data_dir, "topic_log"))


def read_log(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read records from the given topics, or from all topics if none are given."""
    return open_captured_log(spark, data_dir).batch(*topics)


def read_log_repartitioned(
    spark: SparkSession, data_dir: str, *topics: str
) -> DataFrame:
    """Like `read_log`, but repartition if needed so jobs that parse every field use all cores."""
    return repartition_if_few_splits(
        read_log(spark, data_dir, *topics), *POSITION_COLUMNS
    )


def read_declarations(spark: SparkSession, data_dir: str) -> dict[str, DeclaredTable]:
    return declarations_from_df(read_table(spark, data_dir, "declared_columns"))


def read_declaration(spark: SparkSession, data_dir: str, name: str) -> DeclaredTable:
    """Return a table's declaration, or one with no columns if the table is undeclared."""
    return read_declarations(spark, data_dir).get(name, DeclaredTable(name, ()))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read captured POST requests from a Parquet file or, recursively, from a folder."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path, recursiveFileLookup=True)


def stream_requests(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream captured POST requests, picking up new files as they arrive."""
    return stream_files(
        spark, path, REQUEST_SCHEMA, max_batch_bytes or default_batch_bytes(spark)
    )
