"""Maintenance of stored events: deduplication, new event detection and type casting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from weirflow.declarations import DeclaredTable, optional
from weirflow.frames import (
    evaluate_once,
    get_first_per_key,
    map_columns_to_array,
    quoted,
    string_array_literal,
    union_by_name,
)
from weirflow.functions.messages import (
    get_field_kind,
    extract_object_elements,
    parse_message,
    parse_string_fields,
)
from weirflow.functions.values import (
    fingerprint,
    readable_amount,
    readable_flag,
    readable_time,
    utc_date,
)
from weirflow.operators.joins import salted_lookup_join
from weirflow.operators.validation import good_rows, validate
from weirflow.storage import materialize
from weirflow.topics import APP_EVENTS, EVENT_KEY_FIELDS

PURCHASE_LINE_FIELDS = (
    optional("sku"),
    optional("units", "INTEGER"),
    optional("price", "FLOAT"),
)
MAX_BROADCAST_IDS = 5_000_000
_ARRIVAL_ORDER = ("msg_time", "partition_no", "msg_offset")


def count_duplicates(events_df: DataFrame) -> DataFrame:
    """Return the minimum row_id, row count (`copies`) and distinct count (`variants`) per `event`.

    Rows are compared by hash to avoid shuffling the wide columns.
    """
    content_hash = fingerprint(
        *(quoted(name) for name in events_df.columns if name != "row_id")
    )
    return events_df.groupBy(_event_fingerprint()).agg(
        F.min("row_id").alias("row_id"),
        count("*").alias("copies"),
        count_distinct(content_hash).alias("variants"),
    )


def filter_by_row_ids(events_df: DataFrame, retained_ids_df: DataFrame) -> DataFrame:
    """Return the rows whose row_id is in `retained_ids_df`.

    If few rows are dropped, their IDs are broadcast to avoid shuffling the wide table.
    """
    dropped_ids_df = materialize(
        events_df.select("row_id").join(retained_ids_df, "row_id", "left_anti"),
        "dropped-rows",
    )
    if dropped_ids_df.count() <= MAX_BROADCAST_IDS:
        dropped_ids_df = broadcast(dropped_ids_df)
    return events_df.join(dropped_ids_df, "row_id", "left_anti")


def conflicts_by_column(events_df: DataFrame, conflicts_df: DataFrame) -> DataFrame:
    """Count, for each column, the events whose duplicate rows differ in that column.

    `conflicts_df` holds the `count_duplicates` rows with multiple variants. `contradicting` counts
    events with different non-null values, and `only_in_later_copy` those whose first row is null
    in the column.
    """
    columns = events_df.drop("row_id").columns
    values_df = events_df.select(
        _event_fingerprint(),
        "row_id",
        map_columns_to_array("{0}", columns).alias("values"),
    )
    return (
        salted_lookup_join(values_df, conflicts_df.select("event"), ["event"])
        .groupBy("event", "values")
        .agg(F.min("row_id").alias("row_id"))
        .select("event", "row_id", posexplode("values").alias("index", "value"))
        .groupBy("event", "index")
        .agg(
            (F.min("value") != F.max("value")).alias("contradicts"),
            (count("value") < count("*")).alias("has_null"),
            min_by("value", "row_id").isNull().alias("first_is_null"),
        )
        .filter("contradicts OR (has_null AND contradicts IS NOT NULL)")
        .groupBy(get(string_array_literal(columns), "index").alias("column_name"))
        .agg(
            count("*").alias("events"),
            count_if("contradicts").alias("contradicting"),
            count_if("first_is_null").alias("only_in_later_copy"),
        )
    )


def _event_fingerprint() -> Column:
    return fingerprint(*EVENT_KEY_FIELDS).alias("event")


def unseen_events(records_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return all declared fields of each event not yet stored, from its earliest valid record.

    Records are selected using only hashes and log positions, and only those selected are fully
    parsed. If there are few, as when the table is nearly up to date, no payloads are shuffled.
    """
    candidates_df = good_rows(
        validate(records_df, APP_EVENTS.narrowed()), *_ARRIVAL_ORDER
    )
    stored_keys_df = events_df.select(
        _event_fingerprint(), lit(True).alias("is_stored")
    )
    new_offsets_df = (
        union_by_name(
            candidates_df.select(
                _event_fingerprint(), struct(*_ARRIVAL_ORDER).alias("arrival")
            ),
            stored_keys_df,
        )
        .groupBy("event")
        .agg(F.min("arrival").alias("first"), count("is_stored").alias("stored_rows"))
        .filter(col("stored_rows") == 0)
        .select("first.partition_no", "first.msg_offset")
    )
    new_records_df = records_df.join(
        materialize(new_offsets_df, "unseen-events"),
        new_offsets_df.columns,
        "left_semi",
    )
    return good_rows(validate(new_records_df, APP_EVENTS))


def recover_added_values(
    records_df: DataFrame, events_df: DataFrame, table: DeclaredTable
) -> DataFrame:
    """Recover backfill values for declared columns missing from the stored table, one per row.

    Values come from each event's earliest valid record, if the log still retains one.
    """
    added_columns = [
        name for name in table.field_names if name not in events_df.columns
    ]
    values = array(*map(quoted, added_columns)).cast("array<string>").alias("values")
    valid_df = good_rows(
        validate(records_df, table.narrowed(*added_columns)), *_ARRIVAL_ORDER
    )
    candidates_df = valid_df.select(_event_fingerprint(), values, *_ARRIVAL_ORDER)
    earliest_df = get_first_per_key(
        candidates_df, ["event"], _ARRIVAL_ORDER, ["values"]
    )
    recoverable_df = earliest_df.filter(exists("values", isnotnull))
    return (
        salted_lookup_join(
            events_df.select(_event_fingerprint(), "row_id"), recoverable_df, ["event"]
        )
        .select("row_id", posexplode("values").alias("index", "recovered_value"))
        .filter(col("recovered_value").isNotNull())
        .select(
            "row_id",
            get(string_array_literal(added_columns), "index").alias("column_name"),
            "recovered_value",
        )
    )


def with_typed_columns(events_df: DataFrame) -> DataFrame:
    """Parse timestamps, revenue and flags into typed columns; unparseable values become null."""
    typed_df = events_df.withColumns(
        {
            "event_at": readable_time(col("event_time")),
            "install_at": readable_time(col("install_time")),
            "revenue_usd": readable_amount(col("event_revenue_usd")),
            "wifi": readable_flag(col("wifi")),
            "is_retargeting": readable_flag(col("is_retargeting")),
        }
    )
    return typed_df.withColumn("event_date", utc_date(col("event_at")))


def explode_purchase_lines(events_df: DataFrame) -> DataFrame:
    """Explode the `lines` array in each purchase's event_value into one typed row per element."""
    event_value = col("event_value")
    orders_df = evaluate_once(
        events_df.filter(col("event_name") == "purchase"),
        "order",
        parse_string_fields(event_value, ["order_id", "lines"]),
    )
    has_array = get_field_kind(event_value, "lines") == "array"
    elements = extract_object_elements(when(has_array, col("order.lines")))
    lines_df = orders_df.select(
        "row_id", "order.order_id", posexplode(elements).alias("index", "text")
    )
    return evaluate_once(
        lines_df, "line", parse_message(col("text"), PURCHASE_LINE_FIELDS)
    ).select("row_id", (col("index") + 1).alias("line_no"), "order_id", "line.*")
