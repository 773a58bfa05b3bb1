"""CLI handlers. Each function's name and docstring become the command's name and help text."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Mapping
from itertools import groupby
from pathlib import Path

from pyspark.sql import SparkSession

from weirflow.declarations import DeclaredTable
from weirflow.frames import union_by_name
from weirflow.jobs import get_all_jobs, accepts_output_dir, get_job_summary
from weirflow.operators.schemas import DECLARED_SCHEMA, declarations_from_df
from weirflow.plans.collecting import publish_requests
from weirflow.session import get_session_for_columns
from weirflow.sinks.catalog_warehouse import CatalogWarehouse
from weirflow.sinks.csv_folder import csv_writer
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sinks.sql_warehouse import Database, InsertOnlyTables, SqlWarehouse
from weirflow.sinks.table_export import TableExport
from weirflow.sinks.warehouse import Warehouse
from weirflow.sources.captured import read_requests, stream_requests
from weirflow.sources.checkpoints import read_checkpoint
from weirflow.sources.file_log import FileLog
from weirflow.sources.kafka_log import KafkaLog
from weirflow.sources.log import TopicLog
from weirflow.streaming import exports
from weirflow.streaming.collector import Collector
from weirflow.streaming.control import resolve_initial_start_position, start_query
from weirflow.streaming.ingest import IngestionPipeline
from weirflow.streaming.late_records import LatenessRouter
from weirflow.streaming.loader import Loader
from weirflow.streaming.monitor import Monitor
from weirflow.streaming.noisy_installs import NoisyInstalls
from weirflow.streaming.orders import OrderBook
from weirflow.streaming.profiles import InstallProfiles
from weirflow.streaming.purchases import PurchaseMatches
from weirflow.streaming.reject_rate import SlidingRejectRate
from weirflow.streaming.reject_streaks import RejectStreaks
from weirflow.streaming.sessions import Sessions
from weirflow.streaming.silences import SenderSilences
from weirflow.topics import DEFAULT_DECLARATIONS, get_tables_for_topics

MONITORS: dict[str, type[Monitor]] = {
    "install-profiles": InstallProfiles,
    "late-records": LatenessRouter,
    "noisy-installs": NoisyInstalls,
    "orders": OrderBook,
    "purchase-matches": PurchaseMatches,
    "reject-rate": SlidingRejectRate,
    "reject-streaks": RejectStreaks,
    "sessions": Sessions,
    "silences": SenderSilences,
}


def collect(spark: SparkSession, options: Namespace) -> None:
    """Stream captured requests and publish the accepted ones to their topics."""
    collector = Collector(_log(spark, options), options.checkpoint, options.partitions)
    collector.start(
        stream_requests(spark, options.requests), options.interval
    ).awaitTermination()


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish accepted requests that are not yet in the log as a single batch."""
    requests_df = read_requests(spark, options.requests)
    publish_requests(requests_df, _log(spark, options), options.partitions)


def load(spark: SparkSession, options: Namespace) -> None:
    """Stream topics into their declared tables and quarantine invalid records."""
    spark = _get_session(spark, options)
    loader = _loader(spark, options)
    log = _log(spark, options)
    loader.start(
        log, options.checkpoint, options.starting, options.interval
    ).awaitTermination()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Load records that are not yet in the tables as a single batch."""
    spark = _get_session(spark, options)
    _loader(spark, options).backfill(_log(spark, options))


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Run the collector and the loader together."""
    spark = _get_session(spark, options)
    pipeline = IngestionPipeline(
        _log(spark, options),
        _create_warehouse(spark, options),
        options.checkpoint,
        options.topics,
        options.partitions,
        _load_declarations(spark, options),
    )
    pipeline.run(stream_requests(spark, options.requests), options.interval)


def reconcile(spark: SparkSession, options: Namespace) -> None:
    """Create missing declared tables and add missing columns to existing ones."""
    warehouse = _create_warehouse(_get_session(spark, options), options)
    existing_tables = warehouse.tables()
    for table in _load_declarations(spark, options).values():
        if not options.dry_run:
            warehouse.reconcile(table)
        elif table.name not in existing_tables:
            print(f"Would create table {table.name}")
        else:
            for name in warehouse.missing_columns(table.name, table.schema).names:
                print(f"Would add column {name} to table {table.name}")


def watch(spark: SparkSession, options: Namespace) -> None:
    """Print the validation results and declared fields of a topic's records as they arrive."""
    records_df = _log(spark, options).stream(options.topic, starting=options.starting)
    display_args = options.rows, options.cell_width
    exports.watch(
        records_df, _resolve_table(spark, options), options.interval, *display_args
    ).awaitTermination()


def export(spark: SparkSession, options: Namespace) -> None:
    """Stream a topic's valid records into CSV files with headers."""
    log = _log(spark, options)
    start = resolve_initial_start_position(
        log, [options.topic], options.starting, options.checkpoint
    )
    export_df = exports.select_export_rows(
        log.stream(options.topic, starting=start), _resolve_table(spark, options)
    )
    query = start_query(
        csv_writer(export_df, options.output), options.checkpoint, options.interval
    )
    query.awaitTermination()


def monitor(spark: SparkSession, options: Namespace) -> None:
    """Run a stateful monitor and show its result once all available records are processed."""
    stream_monitor = MONITORS[options.name](spark, options.checkpoint)
    stream_monitor.start(_log(spark, options), options.interval).awaitTermination()
    stream_monitor.read().show()


def archive(spark: SparkSession, options: Namespace) -> None:
    """Copy the log into Parquet files, such as the captured table topic_log."""
    source_log = _log(spark, options)
    archive_log = FileLog(spark, options.output)
    exports.archive(
        source_log, archive_log, options.checkpoint, options.interval
    ).awaitTermination()


def mirror(spark: SparkSession, options: Namespace) -> None:
    """Incrementally export a database table's new rows to Parquet."""
    TableExport(
        SqlWarehouse(spark, _create_database(options)), options.table, options.output
    ).run()


def offsets(spark: SparkSession, options: Namespace) -> None:
    """Export the checkpoints of Kafka queries as the captured table checkpoint_offsets."""
    offset_dfs = (
        read_checkpoint(spark, checkpoint_dir, name)
        for name, checkpoint_dir in options.queries
    )
    union_by_name(*offset_dfs).write.parquet(options.output)


def jobs() -> None:
    """List the jobs available to `run`."""
    for module, module_jobs in groupby(
        get_all_jobs().values(), lambda job: job.__module__
    ):
        print(module)
        for job in module_jobs:
            print(f"  {job.__name__:32} {get_job_summary(job)}")


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a job on a directory of captured tables and show or write its result."""
    job = get_all_jobs()[options.job]
    if options.folder and not accepts_output_dir(job):
        raise SystemExit(
            f"The job {options.job} writes nothing, so it takes no --folder"
        )
    result_df = job(
        spark,
        options.data_dir,
        **({"folder": options.folder} if options.folder else {}),
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _get_session(spark: SparkSession, options: Namespace) -> SparkSession:
    return get_session_for_columns(
        spark, (t.field_names for t in _load_declarations(spark, options).values())
    )


def _log(spark: SparkSession, options: Namespace) -> TopicLog:
    if options.log:
        return FileLog(spark, options.log, options.max_batch_bytes)
    settings = dict(options.kafka_setting)
    return KafkaLog(
        spark, options.brokers, options.max_batch_records, options.replicas, settings
    )


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if options.insert_only and not options.database:
        raise SystemExit("--insert-only needs --database")
    if options.tables:
        return ParquetWarehouse(spark, options.tables)
    if options.namespace:
        return CatalogWarehouse(spark, options.namespace, options.table_format)
    return (InsertOnlyTables if options.insert_only else SqlWarehouse)(
        spark, _create_database(options)
    )


def _create_database(options: Namespace) -> Database:
    password = None
    if options.password_file:
        password = (
            Path(options.password_file).read_text(encoding="utf-8").rstrip("\r\n")
        )
    return Database(
        options.database, options.user, password, max_connections=options.connections
    )


def _load_declarations(
    spark: SparkSession, options: Namespace
) -> Mapping[str, DeclaredTable]:
    path = options.declarations
    if not path:
        return DEFAULT_DECLARATIONS
    reader = spark.read.schema(DECLARED_SCHEMA)
    if path.endswith(".csv"):
        strict_reader = reader.options(
            header=True, enforceSchema=False, mode="FAILFAST"
        )
        return declarations_from_df(strict_reader.csv(path))
    return declarations_from_df(reader.parquet(path))


def _resolve_table(spark: SparkSession, options: Namespace) -> DeclaredTable:
    return get_tables_for_topics([options.topic], _load_declarations(spark, options))[
        options.topic
    ]


def _loader(spark: SparkSession, options: Namespace) -> Loader:
    return Loader(
        _create_warehouse(spark, options),
        options.topics,
        _load_declarations(spark, options),
        path_from=options.path_from,
        drop_retries=options.drop_retries,
        report_progress=options.report_progress,
    )
