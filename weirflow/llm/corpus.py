"""Helpers for selecting an operator's input columns and attaching its results to the input rows.

Columns are resolved by exact name and then selected by position, so extra input columns can never
collide with an operator's intermediate columns.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, struct, xxhash64

from weirflow.llm.batches import CHUNK_BYTES
from weirflow.operators.joins import MAX_BROADCAST_ROWS
from weirflow.session import default_settings

DOC_KEY_TYPE = "struct<rank: bigint, digest: bigint>"
_MAX_RANK = 2**63 - 1
_LOW_FOOTPRINT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def use_low_footprint_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply defaults that reduce disk and memory use for steps that materialize their output.

    Shuffle files are cleaned up eagerly, and Arrow batches are limited to a few megabytes because
    the JVM and the Python worker each hold several off-heap copies of a batch. Values already set
    on the session take precedence.
    """
    return default_settings(spark, _LOW_FOOTPRINT_CONF)


def with_original(rows: DataFrame, **column_types: str) -> DataFrame:
    """Select and cast the given columns, and pack the full input row into an `original` struct."""
    if missing := [name for name in column_types if name not in rows.columns]:
        raise ValueError(f"The table lacks the columns {missing}")
    positional_names = [f"c{i}" for i in range(len(rows.columns))]
    cast_cols = (
        F.col(positional_names[rows.columns.index(name)]).cast(dtype).alias(name)
        for name, dtype in column_types.items()
    )
    return rows.toDF(*positional_names).select(
        *cast_cols, struct(*positional_names).alias("original")
    )


def select_and_cast(rows: DataFrame, **column_types: str) -> DataFrame:
    """Select only the given columns, cast to the given types."""
    return with_original(rows, **column_types).drop("original")


def with_doc_key(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text`, `original` and the join key `doc_key`.

    The key is derived from both id and text, so duplicate or null ids do not conflate different
    texts. Keys sort by id with nulls last, and ties are broken by a hash of the text.
    """
    doc_key = struct(
        coalesce("doc_id", lit(_MAX_RANK)).alias("rank"),
        xxhash64("doc_id", "text").alias("digest"),
    )
    return with_original(documents, doc_id="bigint", text="string").withColumn(
        "doc_key", doc_key
    )


def restore_columns(
    rows: DataFrame, source_df: DataFrame, **outputs: Column
) -> DataFrame:
    """Unpack `original` into the columns of `source_df`, replacing or appending `outputs` by name."""
    source_cols = [
        outputs.get(name, F.col(f"original.c{i}")).alias(name)
        for i, name in enumerate(source_df.columns)
    ]
    new_cols = [
        col.alias(name)
        for name, col in outputs.items()
        if name not in source_df.columns
    ]
    return rows.select(*source_cols, *new_cols)


def broadcast_if_few(narrow: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count bound `at_most` is small enough."""
    return broadcast(narrow) if at_most <= MAX_BROADCAST_ROWS else narrow
