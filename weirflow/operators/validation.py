"""Validate messages against a declared table and split them into valid and invalid rows."""

from __future__ import annotations

import operator
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    lit,
    octet_length,
    when,
)

from weirflow.declarations import DeclaredTable
from weirflow.frames import evaluate_once
from weirflow.functions.keys import sender
from weirflow.functions.messages import (
    CORRUPT_RECORD_COLUMN,
    field_names,
    parse_message,
)
from weirflow.functions.values import as_text, utc_date

# The error reason recorded for every quarantined record.
REJECT_REASON = "Required fields are missing"

PathSource = Literal["key", "topic"]


def validate(
    records_df: DataFrame, table: DeclaredTable, message_col: str = "msg_value"
) -> DataFrame:
    """Parse each message once, adding a `fields` struct and an `is_good` flag.

    A record is valid if every required field is non-null after parsing. Empty strings pass, as do
    malformed messages if no field is required. `fields` is null if the message is not a JSON object.
    It stays a struct so that fields such as `topic` or `key` cannot collide with record columns.
    """
    parsed = parse_message(col(message_col).cast("string"), table.fields)
    is_valid = has_required_fields(col("fields"), table)
    return evaluate_once(records_df, "fields", parsed).withColumn("is_good", is_valid)


def has_required_fields(fields: Column, table: DeclaredTable) -> Column:
    """Check that every required field of a parsed message is non-null."""
    not_null_checks = (fields[name].isNotNull() for name in table.required_names)
    return reduce(operator.and_, not_null_checks, lit(True))


def required_probe(table: DeclaredTable) -> Column:
    """Concatenate a validated record's required fields; null if and only if it is invalid."""
    return concat(
        *(col("fields")[name].cast("string") for name in table.required_names)
    )


def flatten(validated: DataFrame, *carried: Column | str) -> DataFrame:
    """Select the `carried` passthrough columns, followed by the flattened declared fields."""
    return validated.select(*carried, "fields.*").drop(CORRUPT_RECORD_COLUMN)


def good_rows(validated: DataFrame, *carried: Column | str) -> DataFrame:
    """Return valid rows for the destination: the `carried` columns, then the declared fields."""
    return flatten(validated.filter("is_good"), *carried)


def bad_rows(
    validated: DataFrame,
    *carried: Column | str,
    path_from: PathSource = "key",
    processed_at: Column | None = None,
) -> DataFrame:
    """Return invalid rows to quarantine: the `carried` columns, then the `reject_columns`."""
    return validated.filter("NOT is_good").select(
        *carried, *reject_columns(path_from, processed_at)
    )


def reject_columns(
    path_from: PathSource = "key", processed_at: Column | None = None
) -> list[Column]:
    """Build the quarantine columns: raw payload, error reason, path and processing date.

    The quarantine table does not allow nulls, so a missing value or key is stored as ''.
    """
    paths = {"key": sender(col("msg_key")), "topic": col("topic")}
    if path_from not in paths:
        raise ValueError(f"path_from must be one of {sorted(paths)}, not {path_from!r}")
    processing_time = current_timestamp() if processed_at is None else processed_at
    return [
        coalesce(as_text(col("msg_value")), lit("")).alias("json_data_string"),
        lit(REJECT_REASON).alias("error_reason"),
        paths[path_from].alias("path"),
        utc_date(processing_time).alias("event_time"),
    ]


def daily_route_totals(records_df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Count how many records would be stored and how many quarantined, per day."""
    return (
        validate(records_df, table.narrowed())
        .groupBy(utc_date(col("msg_time")).alias("log_date"))
        .agg(count("*").alias("records"), count_if("is_good").alias("good"))
        .withColumn("bad", col("records") - col("good"))
        .withColumn("bad_share", col("bad") / col("records"))
    )


def explain_rejects(records_df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Return one row per invalid record with its cause: no_value, not_object or missing_fields.

    For missing_fields, `absent_fields` lists the required fields absent from the message and
    `null_fields` those present but parsed as null. Only invalid records are parsed a second time.
    """
    invalid_df = validate(records_df, table.narrowed()).filter(~col("is_good"))
    with_field_names_df = evaluate_once(
        invalid_df, "sent", field_names(col("msg_value").cast("string"))
    )
    fields = col("fields")

    def list_missing_fields(was_sent: bool) -> Column:
        missing_names = (
            when(
                fields[name].isNull() & (array_contains("sent", name) == was_sent), name
            )
            for name in table.required_names
        )
        return when(fields.isNotNull(), concat_ws(",", *missing_names))

    cause = (
        when(fields.isNotNull(), "missing_fields")
        .when(octet_length("msg_value") > 0, "not_object")
        .otherwise("no_value")
    )
    return with_field_names_df.select(
        "partition_no",
        "msg_offset",
        cause.alias("cause"),
        list_missing_fields(was_sent=False).alias("absent_fields"),
        list_missing_fields(was_sent=True).alias("null_fields"),
    )
