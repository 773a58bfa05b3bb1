"""Delivery audits: what the streaming queries have consumed and what reached the destination.

`checkpoints` has one row per query, batch and partition, covering `start_offset` (inclusive) to
`end_offset` (exclusive). Offsets have gaps, so records are counted rather than derived from offset
differences. Offset filters are pushed down to the scan, so most of a long log is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    greatest,
    lead,
    lit,
    octet_length,
    stack,
    substring,
    when,
)

from weirflow.declarations import DeclaredTable
from weirflow.functions.values import millis_between, readable_time, total
from weirflow.offsets import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    at_or_after,
    collect_offsets,
)
from weirflow.operators.joins import join_small
from weirflow.operators.ordering import (
    with_running_aggregates,
    running_sum,
    slice_by_sequence,
)
from weirflow.operators.validation import good_rows, validate
from weirflow.storage import materialize
from weirflow.topics import APP_EVENTS, EVENT_KEY_FIELDS

# Query names for a job that wrote its destination and quarantine tables in separate queries.
GOOD_QUERY = "good_data"
BAD_QUERY = "bad_data"


def _max_committed_offset() -> Column:
    return F.max(when(col("committed_at").isNotNull(), col("end_offset")))


def get_committed_offsets(
    checkpoints: DataFrame, query: str
) -> dict[tuple[str, int], int]:
    """Return the offset a query would resume from in each partition with a committed batch."""
    return collect_offsets(
        checkpoints.filter(col("query_name") == query), _max_committed_offset()
    )


def compute_consumer_lag(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compute record lag, byte lag and the oldest pending timestamp per query and partition."""
    consumer_keys = ["query_name", *PARTITION_COLUMNS]
    next_offset = col("next_offset")
    positions = checkpoints.groupBy(*consumer_keys).agg(
        _max_committed_offset().alias("next_offset")
    )
    all_have_committed = every(next_offset.isNotNull())
    min_offsets = collect_offsets(
        positions, when(all_have_committed, F.min(next_offset))
    )
    unread = records.filter(at_or_after(min_offsets)).select(
        *POSITION_COLUMNS, "msg_time", octet_length("msg_value").alias("bytes")
    )
    lag_metrics = (
        join_small(unread, positions, PARTITION_COLUMNS, "msg_offset")
        .filter(next_offset.isNull() | (col("msg_offset") >= next_offset))
        .groupBy(*consumer_keys)
        .agg(
            count("*").alias("lag_records"),
            F.sum("bytes").alias("lag_bytes"),
            F.min("msg_time").alias("oldest_waiting"),
        )
    )
    return positions.join(lag_metrics, consumer_keys, "left").fillna(
        0, ["lag_records", "lag_bytes"]
    )


def compute_batch_metrics(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compute the record count, bytes, duration and throughput of every planned batch.

    To avoid a range join, range boundaries are unioned with the records and sorted by offset.
    Each range's total is the running total at its end minus the running total at its start.
    """
    batch_keys = ["query_name", "batch_id"]
    in_bounds = at_or_after(
        collect_offsets(checkpoints, F.min("start_offset"))
    ) & ~at_or_after(collect_offsets(checkpoints, F.max("end_offset")))
    sizes = records.filter(in_bounds).select(
        *POSITION_COLUMNS,
        lit(1).alias("record"),
        octet_length("msg_value").alias("bytes"),
    )
    endpoints = stack(
        lit(2), "start_offset", lit(-1), greatest("start_offset", "end_offset"), lit(1)
    )
    boundaries = checkpoints.select(
        *batch_keys, *PARTITION_COLUMNS, endpoints.alias("msg_offset", "sign")
    )
    combined = materialize(sizes, "record-sizes").unionByName(
        boundaries, allowMissingColumns=True
    )
    # Boundary rows have a null `record`, so they sort before the record with the same offset.
    sort_columns = ["msg_offset", "record"]
    running_totals = {
        "records_below": running_sum(col("record")),
        "bytes_below": running_sum(col("bytes")),
    }
    volumes = (
        with_running_aggregates(
            slice_by_sequence(combined, "msg_offset"),
            PARTITION_COLUMNS,
            sort_columns,
            running_totals,
        )
        .filter(col("sign").isNotNull())
        .groupBy(*batch_keys, *PARTITION_COLUMNS)
        .agg(
            F.sum(col("sign") * col("records_below")).alias("in_range"),
            F.sum(col("sign") * col("bytes_below")).alias("bytes"),
        )
        .groupBy(*batch_keys)
        .agg(
            F.sum("in_range").alias("records"),
            F.sum("bytes").alias("value_bytes"),
            F.max("in_range").alias("largest_partition"),
        )
    )
    elapsed = millis_between(F.min("planned_at"), F.max("committed_at"))
    durations = checkpoints.groupBy(*batch_keys).agg(
        when(every(col("committed_at").isNotNull()), elapsed).alias("duration_ms")
    )
    duration = col("duration_ms")
    throughput = when(duration > 0, 1000 * col("records") / duration)
    return volumes.join(durations, batch_keys).withColumn(
        "records_per_second", throughput
    )


def _find_single_query_ranges(checkpoints: DataFrame) -> DataFrame:
    """Return the disjoint offset ranges committed by exactly one of the two queries."""
    endpoints = stack(lit(2), "start_offset", lit(1), "end_offset", lit(-1))
    offset_window = Window.partitionBy(*PARTITION_COLUMNS).orderBy("from_offset")
    read_by_good, read_by_bad = (
        F.sum(query).over(offset_window) > 0 for query in (GOOD_QUERY, BAD_QUERY)
    )
    sole_reader = when(read_by_good & ~read_by_bad, GOOD_QUERY).when(
        read_by_bad & ~read_by_good, BAD_QUERY
    )
    return (
        checkpoints.filter("committed_at IS NOT NULL AND start_offset < end_offset")
        .select(
            *PARTITION_COLUMNS, "query_name", endpoints.alias("from_offset", "opened")
        )
        .groupBy(*PARTITION_COLUMNS, "from_offset")
        .agg(
            *(
                total(when(col("query_name") == query, col("opened"))).alias(query)
                for query in (GOOD_QUERY, BAD_QUERY)
            )
        )
        .filter((col(GOOD_QUERY) != 0) | (col(BAD_QUERY) != 0))
        .select(
            *PARTITION_COLUMNS,
            "from_offset",
            lead("from_offset").over(offset_window).alias("until_offset"),
            sole_reader.alias("read_by"),
        )
        .filter(col("read_by").isNotNull())
    )


def find_single_query_records(
    records: DataFrame, checkpoints: DataFrame, table: DeclaredTable
) -> DataFrame:
    """Return records read by only one query; `unwritten` marks those the other had to write."""
    ranges = materialize(_find_single_query_ranges(checkpoints), "one-sided-ranges")
    in_bounds = at_or_after(
        collect_offsets(ranges, F.min("from_offset"))
    ) & ~at_or_after(collect_offsets(ranges, F.max("until_offset")))
    single_query_records = join_small(
        records.filter(in_bounds), ranges, PARTITION_COLUMNS, "msg_offset"
    ).filter("from_offset <= msg_offset AND msg_offset < until_offset")
    is_unwritten = col("is_good") != (col("read_by") == GOOD_QUERY)
    return validate(single_query_records, table.narrowed()).select(
        "partition_no",
        "msg_offset",
        "read_by",
        "is_good",
        is_unwritten.alias("unwritten"),
    )


def compare_with_table(records: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Count events in the log, the table or both, plus surplus and missing rows, by event day."""
    log_events = good_rows(
        validate(records, APP_EVENTS.narrowed()), lit(True).alias("is_logged")
    )
    combined = log_events.unionByName(
        stored_events.select(*EVENT_KEY_FIELDS, lit(False).alias("is_logged"))
    )
    event_time = col("event_time")
    log_count = col("in_log")
    table_count = col("in_table")
    day = when(readable_time(event_time).isNotNull(), substring(event_time, 1, 10))
    count_diff = when((log_count > 0) & (table_count > 0), table_count - log_count)
    return (
        combined.groupBy(*EVENT_KEY_FIELDS)
        .agg(
            count_if("is_logged").alias("in_log"),
            count_if(~col("is_logged")).alias("in_table"),
        )
        .groupBy(coalesce(day, lit("unreadable")).alias("event_day"))
        .agg(
            count(count_diff).alias("in_both"),
            count_if(table_count == 0).alias("only_in_log"),
            count_if(log_count == 0).alias("only_in_table"),
            F.sum(greatest(count_diff, lit(0))).alias("surplus_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("missing_rows"),
        )
    )
