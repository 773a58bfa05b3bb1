"""Small helpers that control when and where a DataFrame is evaluated."""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Container, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    from_json,
    lit,
    min_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

MAX_METADATA_ROWS = 100_000
_MAX_REPARTITION_FACTOR = 4


def evaluate_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would parse a message once per field tested. Filters on generator output are not pushed down.
    """
    return rows.withColumn(name, explode(array(expr)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from the source."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_few_splits(
    rows: DataFrame, *keys: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition before expensive parsing if too few input splits would leave most cores idle.

    An input with enough splits is returned unchanged, without a shuffle. A streaming DataFrame has
    no partition count, so the count is taken from `scan`, a batch read of the same files.
    """
    num_splits = max((rows if scan is None else scan).rdd.getNumPartitions(), 1)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if num_splits * 2 >= num_cores:
        return rows
    return rows.repartition(min(num_cores, num_splits * _MAX_REPARTITION_FACTOR), *keys)


def collect_metadata(rows: DataFrame, description: str) -> list[Row]:
    """Collect metadata used to build a plan, such as declarations, enforcing a row limit."""
    collected = rows.limit(MAX_METADATA_ROWS + 1).collect()
    if len(collected) > MAX_METADATA_ROWS:
        raise ValueError(
            f"More than {MAX_METADATA_ROWS:,} {description}; is this the right table?"
        )
    return collected


def compute_rows_digest(rows: DataFrame) -> str:
    """Return a short content hash that is independent of row order and file layout."""
    row_hash = xxhash64(
        xxhash64("*"), map_columns_to_array("{0} IS NULL", rows.columns)
    )
    row_count, hash_sum = rows.agg(
        count("*"), F.sum(row_hash.cast("decimal(20)"))
    ).first()
    return hashlib.sha256(f"{row_count} {hash_sum}".encode()).hexdigest()[:16]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark reads it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(base_name: str, existing_names: Container[str]) -> str:
    """Return `base_name`, with a numeric suffix if its lowercase form is in `existing_names`."""
    suffixed_names = (f"{base_name}_{suffix}" for suffix in itertools.count(2))
    return next(
        name
        for name in itertools.chain([base_name], suffixed_names)
        if name.lower() not in existing_names
    )


def map_columns_to_array(sql_template: str, columns: Sequence[str]) -> Column:
    """Build an array by applying a SQL template to each column, referenced as {0}.

    For a wide table this takes one JVM call instead of several hundred.
    """
    return F.expr(
        f"array({', '.join(sql_template.format(quoted(name)) for name in columns)})"
    )


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal of any length, passing the values to the JVM in one call."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def get_first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Return `keys` and `columns` from the first row per key, ordered by `order_by`.

    Unlike a window, this aggregates partially before the shuffle, so hot keys do not cause skew.
    """
    if not columns:
        return rows.select(*keys).distinct()
    first_row = min_by(struct(*columns), struct(*order_by)).alias("first")
    return rows.groupBy(*keys).agg(first_row).select(*keys, "first.*")
