"""Offset-ordered log processing in steps of bounded size.

Source files are unordered, so an ordered stream receives its entire backlog as one micro-batch.
A large micro-batch is split into offset ranges that are processed and committed sequentially.
After a failure, only the interrupted step is reprocessed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit
from pyspark.sql.streaming import StreamingQuery

from weirflow.frames import cached
from weirflow.offsets import PARTITION_COLUMNS, POSITION_COLUMNS
from weirflow.operators.joins import join_small
from weirflow.operators.ordering import (
    with_running_aggregates,
    running_sum,
    slice_by_sequence,
)
from weirflow.storage import RunFolderRegistry, StoragePath, write_by_value
from weirflow.streaming.control import Batch, for_each_batch

STEP_RECORDS_PER_CORE = 500_000
# Up to this many steps, each rescans the backlog. Above it, one copy is staged, partitioned by step.
MAX_STEPS_WITHOUT_COPY = 8
_MAX_STEPS = 1_000_000


def for_each_step(
    records: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Like `for_each_batch`, but run in steps over a stream opened with `in_offset_order`.

    Each step has higher offsets and a higher batch number than all previous steps.
    """
    spark = records.sparkSession
    root = StoragePath(spark, f"{checkpoint}/steps")
    backlog_registry = RunFolderRegistry(root)
    # Persist the step size so a replayed batch splits identically even if the cluster is resized.
    cores = spark.sparkContext.defaultParallelism
    records_per_step = (root / "size.json").remember(
        lambda: cores * STEP_RECORDS_PER_CORE
    )

    def process_batch(batch: Batch) -> None:
        first_step_number = batch.number * _MAX_STEPS
        num_steps = min(ceil(batch.rows.count() / records_per_step), _MAX_STEPS)
        if num_steps <= 1:
            handler(Batch(batch.rows, first_step_number, batch.load_id))
            return
        backlog_name = f"backlog-{batch.number}"
        with (
            cached(batch.rows.select(*POSITION_COLUMNS)) as positions,
            cached(_compute_step_ranges(positions, num_steps)) as step_ranges,
        ):
            with_steps = _with_step_numbers(batch.rows, step_ranges)
            if num_steps > MAX_STEPS_WITHOUT_COPY:
                backlog_path = backlog_registry.create(
                    backlog_name, partial(write_by_value, with_steps, "step")
                )
                with_steps = spark.read.schema(with_steps.schema).parquet(
                    str(backlog_path)
                )
            else:
                backlog_path = backlog_registry.create(
                    backlog_name, lambda path: StoragePath(spark, path).make_folder()
                )
            for (step,) in sorted(step_ranges.select("step").distinct().collect()):
                commit_marker = backlog_path / f"_done-{step}.json"
                if not commit_marker.exists():
                    step_df = with_steps.filter(col("step") == step).drop("step")
                    handler(
                        Batch(
                            step_df,
                            first_step_number + step,
                            f"{batch.load_id}-{step:06d}",
                        )
                    )
                    commit_marker.create_json(step)
        backlog_registry.remove(backlog_name)

    return for_each_batch(records, process_batch, checkpoint, interval)


def _with_step_numbers(records: DataFrame, step_ranges: DataFrame) -> DataFrame:
    """Assign each record a step by joining to the offset ranges, which avoids sorting payloads."""
    range_condition = (
        "msg_offset >= start_offset AND (end_offset IS NULL OR msg_offset < end_offset)"
    )
    joined = join_small(records, step_ranges, PARTITION_COLUMNS, "msg_offset").filter(
        range_condition
    )
    return joined.select(*records.columns, "step")


def _compute_step_ranges(positions: DataFrame, num_steps: int) -> DataFrame:
    """Split each partition into `num_steps` offset ranges with equal record counts."""
    sliced = slice_by_sequence(positions, "msg_offset")
    ranked = with_running_aggregates(
        sliced, PARTITION_COLUMNS, ["msg_offset"], {"place": running_sum(lit(1))}
    )
    step = expr(f"(place - 1) * {num_steps} DIV place_overall").alias("step")
    start_offsets = ranked.groupBy(*PARTITION_COLUMNS, step).agg(
        F.min("msg_offset").alias("start_offset")
    )
    partition_window = Window.partitionBy(*PARTITION_COLUMNS).orderBy("step")
    return start_offsets.withColumn(
        "end_offset", lead("start_offset").over(partition_window)
    )
