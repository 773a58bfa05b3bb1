"""Streaming exports from a topic to files or the console."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirflow.declarations import DeclaredTable
from weirflow.frames import create_local_dataframe, repartition_if_few_splits
from weirflow.offsets import POSITION_COLUMNS
from weirflow.operators.records import records_as_text
from weirflow.operators.validation import flatten, good_rows, validate
from weirflow.sinks.console import CELL_WIDTH, ROWS_SHOWN, console_writer
from weirflow.sinks.csv_folder import csv_writer, read_csv
from weirflow.sources.captured import open_captured_log
from weirflow.sources.file_log import FileLog
from weirflow.sources.log import TopicLog
from weirflow.storage import new_run_folder
from weirflow.streaming.control import Batch, for_each_batch, start_query
from weirflow.topics import APP_EVENTS, APP_TOPIC, EVENT_KEY_FIELDS


def archive(
    log: TopicLog, archive_log: FileLog, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Copy each record to a file log exactly once and unmodified, to keep it beyond retention."""

    def append_batch(batch: Batch) -> None:
        archive_log.append(batch.rows, batch.load_id)

    return for_each_batch(log.stream(), append_batch, checkpoint, interval)


def scan_topic_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the app event stream as unvalidated text. Reruns append only new records."""
    folder = folder or new_run_folder(spark, "archive")
    text_records = records_as_text(
        open_captured_log(spark, data_dir).read(APP_TOPIC, method="stream")
    )
    writer = text_records.writeStream.format("parquet").option(
        "path", f"{folder}/records"
    )
    start_query(writer, f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(text_records.schema).parquet(f"{folder}/records")


def select_export_rows(records: DataFrame, table: DeclaredTable) -> DataFrame:
    """Select the partition, offset and all declared fields of valid records for CSV export."""
    return good_rows(validate(records, table), "partition_no", "msg_offset")


def stream_to_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream valid app events to CSV files with headers and read them back losslessly."""
    folder = folder or new_run_folder(spark, "csv")
    log = open_captured_log(spark, data_dir)
    records = repartition_if_few_splits(
        log.stream(APP_TOPIC), *POSITION_COLUMNS, scan=log.batch(APP_TOPIC)
    )
    rows = select_export_rows(records, APP_EVENTS)
    start_query(
        csv_writer(rows, f"{folder}/files"), f"{folder}/checkpoint"
    ).awaitTermination()
    free_text_columns = ["campaign", "city", "event_value", "custom_data"]
    return read_csv(spark, f"{folder}/files", rows.schema).select(
        "partition_no", "msg_offset", *EVENT_KEY_FIELDS, *free_text_columns
    )


def watch(
    records: DataFrame,
    table: DeclaredTable,
    interval: str | None = None,
    rows_shown: int = ROWS_SHOWN,
    cell_width: int = CELL_WIDTH,
    on_batch: Callable[[int, int, int], None] | None = None,
) -> StreamingQuery:
    """Print each batch's validation results and parsed fields. Saves no output or checkpoint."""
    parsed = flatten(validate(records, table), "partition_no", "msg_offset", "is_good")
    return start_query(
        console_writer(parsed, rows_shown, cell_width, on_batch), None, interval
    )


def stream_to_console(
    spark: SparkSession,
    data_dir: str,
    rows_shown: int = ROWS_SHOWN,
    cell_width: int = CELL_WIDTH,
) -> DataFrame:
    """Stream app events to the console and return total and printed row counts per batch."""
    batch_stats = []

    def record_batch_stats(batch_id: int, record_count: int, rows_printed: int) -> None:
        batch_stats.append((batch_id, record_count, rows_printed))

    records = open_captured_log(spark, data_dir).stream(APP_TOPIC)
    query = watch(
        records,
        APP_EVENTS,
        "200 milliseconds",
        rows_shown,
        cell_width,
        record_batch_stats,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return create_local_dataframe(
        spark, batch_stats, "batch_id bigint, records bigint, rows_printed int"
    )
