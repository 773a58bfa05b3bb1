"""Ingestion job that routes each record of a topic to its declared table or the quarantine table."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    current_timestamp,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirflow.declarations import DeclaredTable
from weirflow.frames import (
    cached,
    collect_metadata,
    create_local_dataframe,
    repartition_if_few_splits,
)
from weirflow.functions.messages import CORRUPT_RECORD_COLUMN
from weirflow.offsets import POSITION_COLUMNS
from weirflow.operators.validation import PathSource, flatten, reject_columns, validate
from weirflow.sinks.warehouse import DIVERTED_COLUMN, INTERNAL_COLUMNS, Warehouse
from weirflow.sources.log import LOG_SCHEMA, StartPosition, TopicLog
from weirflow.streaming.control import (
    Batch,
    resolve_initial_start_position,
    for_each_batch,
)
from weirflow.streaming.repeats import deduplicate_events
from weirflow.topics import (
    DEFAULT_DECLARATIONS,
    QUARANTINE,
    topic_to_table_name,
    get_tables_for_topics,
)

logger = logging.getLogger(__name__)

LOG_POSITION_COLUMNS = ("log_topic", "log_partition", "log_offset")
RESERVED_NAMES = ("", CORRUPT_RECORD_COLUMN, *INTERNAL_COLUMNS, *LOG_POSITION_COLUMNS)
PROGRESS_TABLE = "loadprogress"
PROGRESS_SCHEMA = (
    "batch_id bigint, topic string, input_rows bigint, good_rows bigint, bad_rows bigint, "
    "first_offsets string, last_offsets string, duration_ms bigint, rows_per_second double, "
    "finished_at timestamp"
)


@dataclass
class Loader:
    """Validates records and appends them to warehouse tables.

    A single query parses each batch once and writes both valid and invalid rows, so the two
    outputs always cover the same input. Writes are keyed by batch, which keeps them exactly-once
    when a batch is replayed after a crash. Each row's log position is stored in log_topic,
    log_partition and log_offset, unless the warehouse accepts only declared columns.

    Attributes:
        topics: The topics to load. If empty, every topic with a declared table is loaded.
        extra_columns: Columns derived from the record and added to both valid and invalid rows.
        keep: A filter on the record and its `is_good` flag; only matching records are written.
        path_from: Whether the quarantine table's `path` comes from the record's key or its topic.
        drop_retries: Whether to deduplicate valid records on their required fields.
        report_progress: Whether to append per-batch metrics to the `loadprogress` table.
    """

    warehouse: Warehouse
    topics: Sequence[str] = ()
    declarations: Mapping[str, DeclaredTable] = field(
        default_factory=DEFAULT_DECLARATIONS.copy
    )
    extra_columns: Mapping[str, Column] = field(default_factory=dict)
    keep: Column | None = None
    path_from: PathSource = "key"
    drop_retries: bool = False
    report_progress: bool = False
    _reconciled: set[str] = field(default_factory=set, init=False, repr=False)

    def start(
        self,
        log: TopicLog,
        checkpoint: str,
        starting: StartPosition = "latest",
        interval: str | None = None,
    ) -> StreamingQuery:
        """Reconcile the table schemas and start the streaming query.

        `starting` applies only to the first run; later runs resume from the checkpoint.
        """
        self.reconcile()
        position = resolve_initial_start_position(
            log, self.topics, starting, checkpoint
        )
        records = self._distinct(log.stream(*self.topics, starting=position))
        return for_each_batch(records, self._load_micro_batch, checkpoint, interval)

    def backfill(self, log: TopicLog) -> None:
        """Load, in a single batch, all records whose log positions are not yet in the tables."""
        self.reconcile()
        load_id = uuid.uuid4().hex
        for topic in self.topics or self._declared_topics(log.batch()):
            records = self._not_loaded(self._distinct(log.batch(topic)), topic)
            self._load_topic(records, topic, Batch(records, 0, load_id))

    def reconcile(self) -> None:
        """Create missing tables and add missing columns to existing ones."""
        for table in (
            *get_tables_for_topics(self.topics, self.declarations).values(),
            QUARANTINE,
        ):
            self._reconcile_table(table)
        if self.report_progress:
            self.warehouse.ensure(PROGRESS_TABLE, StructType.fromDDL(PROGRESS_SCHEMA))

    def _distinct(self, records: DataFrame) -> DataFrame:
        if not self.drop_retries:
            return records
        tables = (
            get_tables_for_topics(self.topics, self.declarations) or self.declarations
        )
        return deduplicate_events(records, tables.values())

    def _carried(self) -> list[Column]:
        extra = (column.alias(name) for name, column in self.extra_columns.items())
        return [
            *(to_log_position_columns() if self.warehouse.takes_extra_columns else ()),
            *extra,
        ]

    def _not_loaded(self, records: DataFrame, topic: str) -> DataFrame:
        if not self.warehouse.takes_extra_columns:
            return records
        table = self.declarations[topic_to_table_name(topic)]
        self._reconcile_table(table)
        valid_df, invalid_df = (
            self.warehouse.read(t.name).select(*LOG_POSITION_COLUMNS)
            for t in (table, QUARANTINE)
        )
        loaded = (
            valid_df.union(invalid_df)
            .toDF(*POSITION_COLUMNS)
            .filter(col("topic") == topic)
        )
        return (
            records
            if loaded.isEmpty()
            else records.join(loaded, list(POSITION_COLUMNS), "left_anti")
        )

    def _reconcile_table(self, table: DeclaredTable) -> None:
        if table.name not in self._reconciled:
            metadata_df = create_local_dataframe(
                self.warehouse.spark, [], LOG_SCHEMA
            ).select(self._carried())
            self.warehouse.reconcile(table, metadata_df.schema.toNullable())
            self._reconciled.add(table.name)

    def _load_micro_batch(self, batch: Batch) -> None:
        if len(self.topics) == 1:
            self._load(batch)
            return
        # Topic filters cannot be pushed down to a micro-batch source, so cache to read it once.
        with cached(batch.rows):
            self._load(batch)

    def _load(self, batch: Batch) -> None:
        for topic in self.topics or self._declared_topics(batch.rows):
            self._load_topic(batch.rows.filter(col("topic") == topic), topic, batch)

    def _declared_topics(self, records: DataFrame) -> Iterator[str]:
        for topic, count in sorted(
            collect_metadata(records.groupBy("topic").count(), "topics")
        ):
            if topic_to_table_name(topic) in self.declarations.keys() - {
                QUARANTINE.name
            }:
                yield topic
            else:
                logger.warning(
                    "Topic %s has no declared table: %d records left", topic, count
                )

    def _load_topic(self, records: DataFrame, topic: str, batch: Batch) -> None:
        start_time = time.monotonic()
        load_id = f"{batch.load_id}-{topic}"
        table = self.declarations[topic_to_table_name(topic)]
        self._reconcile_table(table)
        validated = validate(
            repartition_if_few_splits(records, *POSITION_COLUMNS), table
        )
        if self.keep is not None:
            validated = validated.filter(self.keep)
        metadata_columns = self._carried()
        quarantine_struct = when(
            ~col("is_good"), struct(*metadata_columns, *reject_columns(self.path_from))
        )
        routed = flatten(
            validated, quarantine_struct.alias(DIVERTED_COLUMN), *metadata_columns
        )
        self.warehouse.append_routed(table.name, QUARANTINE.name, routed, load_id)
        if self.report_progress:
            outputs = (
                self.warehouse.read(name, load_id)
                for name in (table.name, QUARANTINE.name)
            )
            progress = _compute_batch_progress(
                *outputs, batch.number, time.monotonic() - start_time
            )
            self.warehouse.append(PROGRESS_TABLE, progress, load_id)


def to_log_position_columns() -> list[Column]:
    """Alias the log position columns to names unlikely to collide with declared fields."""
    return [
        col(column).alias(name)
        for column, name in zip(POSITION_COLUMNS, LOG_POSITION_COLUMNS)
    ]


def from_log_position_columns() -> list[Column]:
    """Alias a loaded row's partition and offset back to their names in the log schema."""
    return [
        col("log_partition").alias("partition_no"),
        col("log_offset").alias("msg_offset"),
    ]


def _compute_batch_progress(
    valid_df: DataFrame, invalid_df: DataFrame, batch_id: int, elapsed_seconds: float
) -> DataFrame:
    def collect_offsets_json(offset_column: str) -> Column:
        entries = sort_array(collect_list(struct("log_partition", offset_column)))
        return to_json(map_from_entries(entries))

    def select_positions(df: DataFrame, is_good: bool) -> DataFrame:
        return df.select(*LOG_POSITION_COLUMNS, lit(is_good).alias("is_good"))

    return (
        select_positions(valid_df, is_good=True)
        .unionByName(select_positions(invalid_df, is_good=False))
        .groupBy(col("log_topic").alias("topic"), "log_partition")
        .agg(
            F.count("*").alias("rows"),
            count_if("is_good").alias("good"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
        .groupBy(lit(batch_id).cast("bigint").alias("batch_id"), "topic")
        .agg(
            F.sum("rows").alias("input_rows"),
            F.sum("good").alias("good_rows"),
            F.sum(col("rows") - col("good")).alias("bad_rows"),
            collect_offsets_json("first_offset").alias("first_offsets"),
            collect_offsets_json("last_offset").alias("last_offsets"),
            lit(int(elapsed_seconds * 1000)).cast("bigint").alias("duration_ms"),
            (F.sum("rows") / elapsed_seconds).alias("rows_per_second"),
            current_timestamp().alias("finished_at"),
        )
    )
