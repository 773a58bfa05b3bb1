"""Helpers for collecting partition offsets and filtering the log by them."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    try_element_at,
)

from weirflow.frames import collect_metadata

PARTITION_COLUMNS = ("topic", "partition_no")
POSITION_COLUMNS = (*PARTITION_COLUMNS, "msg_offset")

Offsets = Mapping[tuple[str, int], int]

_MAX_PUSHED_COMPARISONS = 256


def collect_offsets(df: DataFrame, offset_agg: Column) -> dict[tuple[str, int], int]:
    """Collect `offset_agg` for each topic partition, omitting partitions where it is null."""
    rows = collect_metadata(
        df.groupBy(*PARTITION_COLUMNS).agg(offset_agg), "partitions"
    )
    return {
        (topic, partition): offset
        for topic, partition, offset in rows
        if offset is not None
    }


def at_or_after(offsets: Offsets) -> Column:
    """Build a predicate for records at or after their partition's offset; unlisted partitions pass.

    Simple comparisons are pushed down to the Parquet scan, which skips earlier data. With many
    partitions they would overload the planner, so offsets are looked up in a map instead and only
    the minimum offset per topic is pushed down.
    """
    topic, partition, offset = map(col, POSITION_COLUMNS)
    if len(offsets) <= _MAX_PUSHED_COMPARISONS:
        predicates = (
            (topic != t) | (partition != p) | (offset >= o)
            for (t, p), o in offsets.items()
        )
        return reduce(operator.and_, predicates, lit(True))
    offset_map = map_from_arrays(
        lit([f"{t}/{p}" for t, p in offsets]), lit(list(offsets.values()))
    )
    start_offset = try_element_at(
        offset_map, concat_ws("/", topic, partition.cast("string"))
    )
    offsets_by_topic = defaultdict(dict)
    for (t, p), o in offsets.items():
        offsets_by_topic[t][p] = o
    lower_bounds = (
        (topic != t)
        | ~partition.isin(*start_offsets)
        | (offset >= min(start_offsets.values()))
        for t, start_offsets in list(offsets_by_topic.items())[:_MAX_PUSHED_COMPARISONS]
    )
    return reduce(
        operator.and_, lower_bounds, coalesce(offset >= start_offset, lit(True))
    )
