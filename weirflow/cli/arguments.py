"""The options of each command. `@FILE` reads more of them from a file, one to a line."""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Callable

from weirflow.cli import commands
from weirflow.jobs import get_all_jobs
from weirflow.sinks.console import CELL_WIDTH, ROWS_SHOWN
from weirflow.sources.log import StartPosition
from weirflow.topics import APP_TOPIC, DEFAULT_PARTITIONS


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="weirflow",
        description="Collect JSON messages, validate them against declared tables and load them.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(command=run)
        for add_options in option_sets:
            add_options(added)
        return added

    command(commands.collect, _requests, _log, _checkpoint, _interval)
    command(commands.publish, _requests, _log)
    command(commands.load, _log, _warehouse, _loader, _checkpoint, _starting, _interval)
    command(commands.backfill, _log, _warehouse, _loader)
    ingest = command(
        commands.ingest, _requests, _log, _warehouse, _checkpoint, _interval
    )
    _declarations(ingest)
    ingest.add_argument(
        "--topics", nargs="+", default=[APP_TOPIC], help="the topics to load"
    )
    reconcile = command(commands.reconcile, _warehouse, _declarations)
    reconcile.add_argument(
        "--dry-run", action="store_true", help="only list what is missing"
    )
    watch = command(commands.watch, _log, _one_topic, _starting, _interval)
    watch.add_argument(
        "--rows", type=int, default=ROWS_SHOWN, help="the rows shown of each batch"
    )
    watch.add_argument(
        "--cell-width", type=int, default=CELL_WIDTH, help="0 shows whole values"
    )
    export = command(
        commands.export, _log, _one_topic, _checkpoint, _starting, _interval
    )
    export.add_argument("--output", required=True, help="the folder of the CSV files")
    monitor = command(commands.monitor, _log, _checkpoint, _interval)
    monitor.add_argument("name", choices=commands.MONITORS)
    archive = command(commands.archive, _log, _checkpoint, _interval)
    archive.add_argument("--output", required=True, help="the folder of the copy")
    mirror = command(commands.mirror, _database_access)
    mirror.add_argument("table", help="a table with an integer primary key")
    mirror.add_argument("--database", required=True, help="the database's JDBC URL")
    mirror.add_argument("--output", required=True, help="the folder of the copy")
    offsets = command(commands.offsets)
    offsets.add_argument("queries", type=setting, nargs="+", metavar="QUERY=CHECKPOINT")
    offsets.add_argument("--output", required=True, help="a new Parquet folder")
    command(commands.jobs)
    run = command(commands.run)
    run.add_argument(
        "job", choices=get_all_jobs(), metavar="JOB", help="a name that `jobs` lists"
    )
    run.add_argument("data_dir", help="the folder of the captured tables")
    run.add_argument("--output", help="write the result to this new Parquet folder")
    run.add_argument(
        "--folder", help="where a job that writes keeps its tables and checkpoint"
    )
    return parser


def start_position(text: str) -> StartPosition:
    """`earliest`, `latest`, or offsets as JSON of the form {"topic": {"0": 17}}."""
    if text in ("earliest", "latest"):
        return text
    try:
        return {
            (topic, int(number)): int(offset)
            for topic, offsets in json.loads(text).items()
            for number, offset in offsets.items()
        }
    except AttributeError as error:
        raise ValueError(
            f"These are no offsets by topic and partition: {text}"
        ) from error


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _requests(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--requests", required=True, help="the Parquet files of captured posts"
    )
    parser.add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="partitions of a new topic",
    )


def _log(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--log", help="the log as Parquet files")
    where.add_argument("--brokers", help="the log on Kafka: HOST:PORT[,HOST:PORT...]")
    parser.add_argument(
        "--replicas", type=int, help="the replication factor of a new Kafka topic"
    )
    parser.add_argument(
        "--max-batch-records", type=int, help="the most Kafka records in a batch"
    )
    parser.add_argument(
        "--max-batch-bytes", type=int, help="the most bytes of files in a batch"
    )
    parser.add_argument(
        "--kafka-setting",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the Kafka clients, such as security.protocol=SSL",
    )


def _warehouse(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--tables", help="the tables as Parquet folders")
    where.add_argument("--database", help="the tables in a database: its JDBC URL")
    where.add_argument(
        "--namespace", help="the tables in Spark's catalog: their namespace"
    )
    parser.add_argument(
        "--table-format", default="parquet", help="the format of catalog tables"
    )
    _database_access(parser)
    parser.add_argument(
        "--insert-only",
        action="store_true",
        help="only insert declared columns into a database's tables; a crash may repeat rows",
    )


def _database_access(parser: ArgumentParser) -> None:
    parser.add_argument("--user", help="the database user")
    parser.add_argument(
        "--password-file", help="a local file that holds the user's password"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="the most open at a time"
    )


def _declarations(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--declarations",
        help="a Parquet or CSV table of declared columns; default: the built-in",
    )


def _loader(parser: ArgumentParser) -> None:
    _declarations(parser)
    parser.add_argument(
        "--topics", nargs="+", default=[], help="default: all that have a table"
    )
    parser.add_argument(
        "--path-from",
        choices=["key", "topic"],
        default="key",
        help="the quarantine's `path`",
    )
    parser.add_argument(
        "--drop-retries",
        action="store_true",
        help="store equal required fields only once",
    )
    parser.add_argument(
        "--report-progress",
        action="store_true",
        help="add a row per batch to `loadprogress`",
    )


def _one_topic(parser: ArgumentParser) -> None:
    _declarations(parser)
    parser.add_argument("--topic", default=APP_TOPIC, help=f"default: {APP_TOPIC}")


def _checkpoint(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="the folder that keeps the progress"
    )


def _starting(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--starting",
        type=start_position,
        default="latest",
        help='where the first start begins: latest (default), earliest or {"topic": {"0": 17}}',
    )


def _interval(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        help="the time between batches, such as '30 seconds'; default: drain and stop",
    )
