"""Running aggregates, row numbering and exact percentiles over groups too large for one task.

A window processes a whole group in one task, and one partition or sender may hold a third of all
rows. To handle this skew, each group is split into ordered *slices*. Each slice is aggregated, a
window over those partial aggregates gives each slice its starting value, and the slices are then
scanned in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    when,
)

from weirflow.storage import materialize

SLICE = "slice_no"
SLICE_BITS = 14
_MAX_QUANTILES = 16_384


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, its aggregate function, and a function to merge nullable partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def slice_by_sequence(
    rows: DataFrame, sequence: str, bits: int = SLICE_BITS
) -> DataFrame:
    """Assign slices of 2**bits values from a sequence column, such as an offset, without a shuffle."""
    return rows.withColumn(SLICE, shiftright(sequence, bits))


def slice_by_quantiles(
    rows: DataFrame, number: str, measured_on: DataFrame
) -> DataFrame:
    """Assign slices from an integer column whose values may be sparse, such as hashed ids.

    The boundaries are quantiles of that column in `measured_on`, so no rows are materialized.
    """
    num_slices = min((measured_on.count() >> SLICE_BITS) + 1, _MAX_QUANTILES)
    boundary_values = []
    if fractions_sql := ", ".join(
        f"{rank} / {num_slices}" for rank in range(1, num_slices)
    ):
        quantiles = percentile_approx(
            number, expr(f"array({fractions_sql})"), 8 * num_slices
        )
        boundary_values = measured_on.agg(quantiles).first()[0] or []
    boundaries = from_json(lit(str(boundary_values)), "array<bigint>")

    def binary_search_step(index: Column, step: Column) -> Column:
        is_above_boundary = get(boundaries, index + step - 1) < col(number)
        return when(is_above_boundary, index + step).otherwise(index)

    steps = [1 << bit for bit in range(len(boundary_values).bit_length(), -1, -1)]
    return rows.withColumn(SLICE, F.aggregate(lit(steps), lit(0), binary_search_step))


def slice_by_range(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    materialize_fn: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Assign slices of at most 2**SLICE_BITS rows for any sort order and value distribution.

    Spark resamples the range boundaries on each evaluation, so the result is materialized.
    """
    sorted_df = rows.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    slice_no = shiftright(monotonically_increasing_id(), SLICE_BITS)
    return materialize_fn(sorted_df.withColumn(SLICE, slice_no), "slices")


def with_running_aggregates(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    descending: bool = False,
    exclusive: bool = False,
) -> DataFrame:
    """Add each aggregate's running value as `name` and its group-wide value as `name_overall`.

    Group columns must not be null. The input is scanned twice, so it should be cheap to read. With
    `exclusive`, the running value excludes the current row.
    """
    direction = desc if descending else asc
    group_window = Window.partitionBy(*group_cols or [lit(0)]).orderBy(direction(SLICE))
    preceding_slices_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_window = (
        Window.partitionBy(*group_cols, SLICE)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    )

    partial_aggs = []
    carry_cols = []
    running_cols = {}
    for name, spec in aggregates.items():
        partial_aggs.append(spec.aggregate(spec.value).alias(name))
        carry_cols.append(
            spec.aggregate(col(name))
            .over(preceding_slices_window)
            .alias(f"{name}_carried")
        )
        carry_cols.append(
            spec.aggregate(col(name)).over(all_slices_window).alias(f"{name}_overall")
        )
        slice_running_value = spec.aggregate(spec.value).over(slice_window)
        running_cols[name] = spec.combine(col(f"{name}_carried"), slice_running_value)

    carry_df = (
        sliced_df.groupBy(*group_cols, SLICE)
        .agg(*partial_aggs)
        .select(*group_cols, SLICE, *carry_cols)
    )
    return (
        sliced_df.join(carry_df, [*group_cols, SLICE], "left")
        .withColumns(running_cols)
        .drop(SLICE, *(f"{name}_carried" for name in aggregates))
    )


def number_rows(
    sliced_df: DataFrame, group_cols: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each group from 1, without gaps."""
    return with_running_aggregates(
        sliced_df, group_cols, order, {name: running_sum(lit(1))}
    ).drop(f"{name}_overall")


def rank_values(rows: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Compute `occurrences` and cumulative counts per group and value for `exact_percentile`."""
    value_counts_df = rows.groupBy(*group_cols, value).agg(
        count("*").alias("occurrences")
    )
    sliced_df = slice_by_range(value_counts_df, group_cols, [value])
    return with_running_aggregates(
        sliced_df, group_cols, [value], {"place": running_sum(col("occurrences"))}
    )


def exact_percentile(value: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate for use on the output of `rank_values`."""
    return F.min(when(col("place") * 100 >= col("place_overall") * percent, col(value)))
