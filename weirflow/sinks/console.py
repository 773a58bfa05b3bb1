"""Console sink for inspecting a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

ROWS_SHOWN = 20
CELL_WIDTH = 20


def console_writer(
    stream_df: DataFrame,
    max_rows: int = ROWS_SHOWN,
    cell_width: int = CELL_WIDTH,
    on_batch: Callable[[int, int, int], None] | None = None,
) -> DataStreamWriter:
    """Return a writer that prints each micro-batch's row count and first rows.

    A `cell_width` of 0 disables truncation. `on_batch` receives the batch ID, the row count and
    the number of rows printed. Spark's console sink collects the whole batch to the driver; this
    writer collects only the rows it prints.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_count = batch_df.count()
        preview = batch_df.limit(max_rows).toArrow()
        print(f"Batch {batch_id}: {row_count} rows")
        batch_df.sparkSession.createDataFrame(preview, batch_df.schema).show(
            max_rows, cell_width
        )
        if on_batch:
            on_batch(batch_id, row_count, preview.num_rows)

    return stream_df.writeStream.outputMode("append").foreachBatch(show_batch)
