"""Normalize Google Play and Apple notifications into a single ledger of purchases and refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, struct, when

from weirflow.declarations import optional
from weirflow.frames import evaluate_once, get_first_per_key
from weirflow.functions.messages import (
    extract_decimal,
    extract_nested_object,
    parse_message,
    parse_string_fields,
)
from weirflow.functions.values import as_text, ascii_lower, bind, total, utc_date
from weirflow.offsets import POSITION_COLUMNS
from weirflow.topics import APPLE_TOPIC, PLAY_TOPIC

STORE_TOPICS = (PLAY_TOPIC, APPLE_TOPIC)
BOOKING_KEY = ("topic", "order_id", "order_state")
MAX_PRICE = 10**12
_MONEY_TYPE = "decimal(28,6)"
_NOTIFICATION_FIELDS = (
    "order_id",
    "bundle_id",
    "currency",
    "order_state",
    "changed_at",
)


def parse_notifications(records_df: DataFrame) -> DataFrame:
    """Parse both stores' records into a common schema, keeping `raw_text` only for invalid ones.

    A notification `is_usable` if it has an order, app, currency, state and time, and its price is
    an unquoted number from 0 to `MAX_PRICE`. Prices are rounded half up to six decimal places.
    """
    raw_text = col("raw_text")
    notification = when(
        col("topic") == PLAY_TOPIC, _parse_play_notification(raw_text)
    ).otherwise(_parse_apple_notification(raw_text))
    price = bind(
        extract_decimal(raw_text, "price"),
        lambda amount: when(amount.between(0, MAX_PRICE), amount),
    ).cast(_MONEY_TYPE)
    decoded_df = records_df.select(
        *POSITION_COLUMNS, as_text(col("msg_value")).alias("raw_text")
    )
    parsed_df = evaluate_once(
        evaluate_once(decoded_df, "notice", notification), "price", price
    )
    is_usable = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*_NOTIFICATION_FIELDS, "price"))
    )
    return parsed_df.select(
        *POSITION_COLUMNS, "notice.*", "price", "raw_text"
    ).withColumns({"is_usable": is_usable, "raw_text": when(~is_usable, raw_text)})


def build_bookings(notifications_df: DataFrame) -> DataFrame:
    """Deduplicate valid notifications, keeping each order's earliest purchase and earliest refund.

    States are compared ignoring ASCII case, and ties are broken by partition and offset.
    """
    valid_df = notifications_df.filter("is_usable").withColumn(
        "order_state", ascii_lower(col("order_state"))
    )
    sort_cols = ("changed_at", "partition_no", "msg_offset")
    return get_first_per_key(
        valid_df.filter(col("order_state").isin("purchased", "refunded")),
        BOOKING_KEY,
        sort_cols,
        ("bundle_id", "currency", "price", *sort_cols),
    )


def daily_sales(ledger_df: DataFrame) -> DataFrame:
    """Aggregate purchases and refunds by store, app, currency and UTC day, without FX conversion."""
    is_purchase = col("order_state") == "purchased"
    booking_date = utc_date(col("changed_at")).alias("booked_on")
    return (
        ledger_df.groupBy("topic", "bundle_id", "currency", booking_date)
        .agg(
            count_if(is_purchase).alias("purchases"),
            count_if(~is_purchase).alias("refunds"),
            total(when(is_purchase, col("price"))).cast(_MONEY_TYPE).alias("gross"),
            total(when(~is_purchase, col("price"))).cast(_MONEY_TYPE).alias("refunded"),
        )
        .withColumn("net", (col("gross") - col("refunded")).cast(_MONEY_TYPE))
    )


def _build_notification_struct(*values: Column) -> Column:
    return struct(
        *(
            value.alias(name)
            for name, value in zip(_NOTIFICATION_FIELDS, values, strict=True)
        )
    )


def _parse_play_notification(message: Column) -> Column:
    fields = [
        *map(optional, _NOTIFICATION_FIELDS[:-1]),
        optional("changed_at", "DATETIME"),
    ]
    return bind(
        parse_message(message, fields),
        lambda parsed: _build_notification_struct(
            *(parsed[name] for name in _NOTIFICATION_FIELDS)
        ),
    )


def _parse_apple_notification(message: Column) -> Column:
    envelope = parse_message(
        message, [optional("noticeType"), optional("signedAt", "DATETIME")]
    )

    def parse_nested_fields(data: Column) -> Column:
        return struct(
            envelope.alias("top"),
            parse_string_fields(data, ["bundleId"]).alias("data"),
            parse_string_fields(
                extract_nested_object(data, "order"), ["id", "currency"]
            ).alias("order"),
        )

    def flatten_notification(parsed: Column) -> Column:
        top_level = parsed["top"]
        data = parsed["data"]
        order = parsed["order"]
        return _build_notification_struct(
            order["id"],
            data["bundleId"],
            order["currency"],
            top_level["noticeType"],
            top_level["signedAt"],
        )

    return bind(
        bind(extract_nested_object(message, "data"), parse_nested_fields),
        flatten_notification,
    )
