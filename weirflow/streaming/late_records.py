"""Route records that lag too far behind their partition's high-water mark to a side table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    floor,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirflow.frames import cached
from weirflow.functions.values import (
    MICROS_PER_SECOND,
    micros_between,
    millis_between,
    total,
)
from weirflow.offsets import PARTITION_COLUMNS, POSITION_COLUMNS
from weirflow.operators.ordering import (
    SLICE,
    with_running_aggregates,
    running_max,
    slice_by_sequence,
)
from weirflow.sinks.keyed_table import KeyedTable
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sinks.warehouse import DIVERTED_COLUMN
from weirflow.sources.captured import open_captured_log
from weirflow.sources.log import LOG_SCHEMA, TopicLog
from weirflow.streaming.control import Batch
from weirflow.streaming.monitor import Monitor
from weirflow.streaming.steps import for_each_step

logger = logging.getLogger(__name__)

ALLOWED_LATENESS_SECONDS = 10 * 60
ON_TIME_TABLE = "timelyrecords"
LATE_TABLE = "laterecords"
LATE_SCHEMA = f"{LOG_SCHEMA}, high_time timestamp, late_seconds bigint"
HIGH_WATER_MARK_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, msg_time timestamp"
)
MAX_BROADCAST_CLOCK_BYTES = 64 << 20
_BYTES_PER_RANGE = 160
_BYTES_PER_HIGH_WATER_MARK = 32
_RANGE_BITS = 8
_RANGE_KEY = (*PARTITION_COLUMNS, SLICE)


class LatenessRouter(Monitor):
    """Routes each record to the on-time table or the late table, without dropping any.

    A partition's high-water mark is the maximum timestamp at any lower offset. Unlike a Spark
    watermark, it advances per record and per partition, so batch boundaries do not affect results.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self._tables = ParquetWarehouse(spark, f"{self.folder}/tables")
        self._clocks = KeyedTable(
            spark,
            f"{self.folder}/clocks",
            HIGH_WATER_MARK_SCHEMA,
            _compute_high_water_marks,
        )

    def start(self, log: TopicLog, interval: str | None = None) -> StreamingQuery:
        self._tables.ensure(ON_TIME_TABLE, StructType.fromDDL(LOG_SCHEMA))
        self._tables.ensure(LATE_TABLE, StructType.fromDDL(LATE_SCHEMA))
        records = log.stream(in_offset_order=True)
        return for_each_step(records, self._route, self.checkpoint, interval)

    def timely(self) -> DataFrame:
        """Return the on-time records, unchanged."""
        return self._tables.read(ON_TIME_TABLE)

    def read(self) -> DataFrame:
        """Return the late records with their high-water mark and lateness in seconds."""
        return self._tables.read(LATE_TABLE)

    def _route(self, batch: Batch) -> None:
        # Compute high-water marks from positions and timestamps only, then join to the full records.
        records = batch.rows
        previous_marks = self._clocks.read(before=batch.number)
        with (
            cached(records.select(*POSITION_COLUMNS, "msg_time")) as times,
            cached(
                _find_missed_high_water_marks(times.unionByName(previous_marks))
            ) as missed_marks,
        ):
            row_bytes = _BYTES_PER_RANGE + _BYTES_PER_HIGH_WATER_MARK * size("clocks")
            late_count, estimated_bytes = missed_marks.agg(
                total("n_late"), total(row_bytes)
            ).first()
            logger.info("Batch %d has %d late records", batch.number, late_count)
            join_hint = (
                "broadcast"
                if estimated_bytes <= MAX_BROADCAST_CLOCK_BYTES
                else "shuffle_hash"
            )
            routed = _route_by_lateness(records, missed_marks.hint(join_hint))
            self._tables.append_routed(ON_TIME_TABLE, LATE_TABLE, routed, batch.load_id)
            self._clocks.upsert(times, batch.number)


def _is_late() -> Column:
    return (
        micros_between("msg_time", "high_time")
        > ALLOWED_LATENESS_SECONDS * MICROS_PER_SECOND
    )


def _find_missed_high_water_marks(times: DataFrame) -> DataFrame:
    """Collect late records' high-water marks per offset range, each with its first late offset.

    A record's own timestamp can never make it late. Late records with the same mark share an entry,
    so a far-future timestamp that makes all subsequent records late adds only one entry per range.
    """
    sliced = slice_by_sequence(times, "msg_offset")
    aggregates = {"high_time": running_max(col("msg_time"))}
    late_records = with_running_aggregates(
        sliced, PARTITION_COLUMNS, ["msg_offset"], aggregates
    ).filter(_is_late())
    high_water_marks = collect_list(struct("high_time", "since")).alias("clocks")
    return (
        slice_by_sequence(late_records, "msg_offset", _RANGE_BITS)
        .groupBy(*_RANGE_KEY, "high_time")
        .agg(F.min("msg_offset").alias("since"), count("*").alias("n_late"))
        .groupBy(*_RANGE_KEY)
        .agg(high_water_marks, F.sum("n_late").alias("n_late"))
    )


def _route_by_lateness(records: DataFrame, missed_marks: DataFrame) -> DataFrame:
    """Flag late records using the latest missed high-water mark in their range as of their offset.

    For a late record, this is its exact high-water mark. An on-time record may match an earlier
    mark, which still classifies it as on time.
    """
    applicable_marks = F.filter(
        "clocks", lambda mark: mark["since"] <= col("msg_offset")
    )
    late_seconds = floor(millis_between("msg_time", "high_time") / 1000).alias(
        "late_seconds"
    )
    late_record = when(_is_late(), struct(*records.columns, "high_time", late_seconds))
    return (
        slice_by_sequence(records, "msg_offset", _RANGE_BITS)
        .join(missed_marks, list(_RANGE_KEY), "left")
        .withColumn("high_time", array_max(applicable_marks)["high_time"])
        .select(*records.columns, late_record.alias(DIVERTED_COLUMN))
    )


def _compute_high_water_marks(times: DataFrame) -> DataFrame:
    return times.groupBy(*PARTITION_COLUMNS).agg(
        F.max("msg_offset").alias("msg_offset"), F.max("msg_time").alias("msg_time")
    )


def stream_late_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Route late records from the captured log to a side table and return their lateness."""
    late_records = LatenessRouter(spark, folder).catch_up(
        open_captured_log(spark, data_dir)
    )
    return late_records.select(
        *POSITION_COLUMNS, "msg_time", "high_time", "late_seconds"
    )
