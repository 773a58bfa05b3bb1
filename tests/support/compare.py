"""Test helpers for collecting Spark results and comparing them regardless of row order."""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tests.support.rows import Row
from weirflow.frames import create_local_dataframe


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def count_values(rows: DataFrame | Iterable[Row], *columns: str) -> Counter:
    """Count occurrences of each value in a column, or of each value tuple for multiple columns."""
    if isinstance(rows, DataFrame):
        rows = collect_rows(rows.select(*columns))
    if len(columns) == 1:
        return Counter(row[columns[0]] for row in rows)
    return Counter(tuple(row[column] for column in columns) for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns that pass through a shuffle."""
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", get_physical_plan(df))
    return set(re.findall(r"(\w+)#\d", " ".join(exchange_inputs)))


def measure_max_broadcast_rows(df: DataFrame) -> float:
    """Execute the query and return its largest broadcast row count, to three significant digits."""
    df.toArrow()
    row_counts = re.findall(
        r"BroadcastQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(df)
    )
    return max(map(float, row_counts), default=0)


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable[Any],
    value_type: str = "string",
) -> list[Any]:
    """Evaluate the expression for each value and return the results in input order."""
    input_df = create_local_dataframe(
        spark, list(enumerate(values)), f"place int, value {value_type}"
    )
    result_rows = collect_rows(
        input_df.select("place", expression(col("value")).alias("result"))
    )
    return [row["result"] for row in sorted(result_rows, key=lambda row: row["place"])]


def assert_evaluates_to(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    expected: dict,
    value_type: str = "string",
) -> None:
    """Assert that the expression maps each key of `expected` to its value."""
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, value_type)))
        == expected
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_groups, expected_groups = (
        _group_floats_by_row(table, float_columns) for table in (actual, expected)
    )
    assert actual_groups.keys() == expected_groups.keys()
    for key, expected_group in expected_groups.items():
        assert actual_groups[key] == [
            list(map(_approx_or_none, floats)) for floats in expected_group
        ], key


def _approx_or_none(number: float | None) -> Any:
    return None if number is None else pytest.approx(number, rel=1e-9)


def _group_floats_by_row(
    table: pa.Table, float_columns: Sequence[str]
) -> dict[tuple, list[list]]:
    groups: dict[tuple, list[list]] = {}
    for row in table.to_pylist():
        floats = [row.pop(name) for name in float_columns]
        groups.setdefault(_to_hashable(row), []).append(floats)
    return {row: sorted(floats, key=repr) for row, floats in groups.items()}


def _to_hashable(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value
