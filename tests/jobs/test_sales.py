"""Tests for the Google Play and App Store sales ledger. Orders and invalid notifications are synthetic."""

import json
from collections import defaultdict
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import plain
from tests.support.captures import Capture
from tests.support.rows import make_order_change, record
from weirflow.operators.sales import parse_notifications
from weirflow.plans.sales import (
    LEDGER_TABLE,
    INVALID_NOTIFICATIONS_TABLE,
    book_store_sales,
)
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sources.captured import read_log
from weirflow.topics import APPLE_TOPIC, PLAY_TOPIC

APP = "com.example.a"
DAY = date(2025, 2, 10)
NEXT_DAY = date(2025, 2, 11)
APPLE_DATA = {"bundleId": APP, "order": {"id": "order-1", "currency": "EUR"}}

FIELD_PATHS = {
    PLAY_TOPIC: "order_id bundle_id currency order_state changed_at price",
    APPLE_TOPIC: "data.order.id data.bundleId data.order.currency noticeType signedAt price",
}


def make_play_record(offset, partition=0, **fields):
    payload = make_order_change(**{"currency": "EUR", "price": 2} | fields)
    return record(offset, payload, PLAY_TOPIC, partition)


def make_apple_record(offset, **fields):
    payload = {
        "noticeType": "PURCHASED",
        "signedAt": 1739188800,
        "price": 5,
        "data": APPLE_DATA,
    }
    return record(offset, payload | fields, APPLE_TOPIC)


def get_value_at_path(node, path):
    for name in path.split("."):
        node = node.get(name) if isinstance(node, dict) else None
    return node


def moment(raw_time):
    try:
        if type(raw_time) is int:
            return datetime.fromtimestamp(raw_time, timezone.utc)
        parsed = datetime.fromisoformat(raw_time)
        return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    except (TypeError, ValueError):
        return None


@pytest.mark.job("book_store_sales")
@pytest.mark.parametrize("capture", ["sample", "empty"], indirect=True)
def test_sales_report_matches_reference_implementation(capture, result):
    notifications = defaultdict(list)
    for row in capture.rows("topic_log"):
        if row["topic"] not in FIELD_PATHS:
            continue
        payload = plain.parse_json_object(row["msg_value"])
        *text_fields, raw_time, price = (
            get_value_at_path(payload, path)
            for path in FIELD_PATHS[row["topic"]].split()
        )
        order_id, bundle_id, currency, state = map(plain.field_text, text_fields)
        has_valid_price = type(price) in (int, float) and 0 <= price <= 10**12
        if (
            has_valid_price
            and None not in text_fields
            and (event_time := moment(raw_time))
        ):
            notification = (
                event_time,
                row["partition_no"],
                row["msg_offset"],
                bundle_id,
                currency,
                price,
            )
            notifications[row["topic"], order_id, state.lower()].append(notification)
    daily_amounts = defaultdict(lambda: {"purchased": [], "refunded": []})
    for (topic, _, state), candidates in notifications.items():
        event_time, _, _, bundle_id, currency, price = min(candidates)
        if state in ("purchased", "refunded"):
            amount = Decimal(str(price)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            daily_amounts[topic, bundle_id, currency, event_time.date()][state].append(
                amount
            )
    expected = []
    for key, amounts in daily_amounts.items():
        gross, refunded = map(sum, amounts.values())
        expected.append(
            (*key, *map(len, amounts.values()), gross, refunded, gross - refunded)
        )
    assert sorted(tuple(row.values()) for row in result) == sorted(expected)


def test_ledger_keeps_only_earliest_notification_per_order_state(spark, tmp_path):
    invalid_records = [
        make_play_record(20, price="1", changed_at="2025-02-01T00:00:00Z"),
        make_play_record(21, currency=None),
        record(22, None, PLAY_TOPIC),
        make_apple_record(23, data=json.dumps(APPLE_DATA)),
        make_apple_record(24, signedAt="soon"),
    ]
    log = [
        make_play_record(1, price=7, changed_at="2025-02-10T13:00:00Z"),
        make_play_record(2, partition=1, price=8),
        make_play_record(3, order_state="Purchased"),
        make_play_record(4, order_state="pending"),
        make_play_record(
            5,
            order_id="unseen",
            order_state="refunded",
            changed_at="2025-02-10T23:00:00-02:00",
        ),
        make_apple_record(6),
        make_apple_record(7, noticeType="REFUNDED", price=1.5),
        *invalid_records,
    ]
    expected = {
        (PLAY_TOPIC, APP, "EUR", DAY, 1, 0, 2, 0, 2),
        (PLAY_TOPIC, APP, "EUR", NEXT_DAY, 0, 1, 0, 2, -2),
        (APPLE_TOPIC, APP, "EUR", DAY, 1, 1, 5, Decimal("1.5"), Decimal("3.5")),
    }
    output_dir = str(tmp_path / "out")

    def run_sales_job(capture_name, records):
        capture = Capture.create(tmp_path / capture_name, topic_log=records)
        return set(
            map(tuple, book_store_sales(spark, str(capture), output_dir).collect())
        )

    assert run_sales_job("first", log) == expected
    extended_log = [*log, make_play_record(30, order_id="order-2", currency="USD")]
    assert run_sales_job("second", extended_log) == expected | {
        (PLAY_TOPIC, APP, "USD", DAY, 1, 0, 2, 0, 2)
    }
    warehouse = ParquetWarehouse(spark, output_dir)
    assert warehouse.read(LEDGER_TABLE).count() == 5
    quarantined = sorted(
        (row.msg_offset, row.raw_text)
        for row in warehouse.read(INVALID_NOTIFICATIONS_TABLE).collect()
    )
    assert quarantined == [
        (row["msg_offset"], row["msg_value"] and row["msg_value"].decode())
        for row in invalid_records
    ]


def test_prices_keep_full_precision_before_rounding(spark, tmp_path):
    expected_prices = {
        "0": "0",
        "1e-999999999": "0",
        "0.0000005": "0.000001",
        "0.00000049999999999999999": "0",
        "999999999999.1234565": "999999999999.123457",
        "1e12": "1000000000000",
        '"1", "price": 3': "3",
        "1000000000000.0000001": None,
        "-0.0000001": None,
        "1e999999999": None,
        '3, "price": 1e20': None,
        '"3"': None,
        "true": None,
    }
    log = [
        record(offset, f'{{"price": {raw_price}}}', PLAY_TOPIC)
        for offset, raw_price in enumerate(expected_prices)
    ]
    notifications_df = parse_notifications(
        read_log(spark, str(Capture.create(tmp_path, topic_log=log)))
    )
    actual = [row.price for row in notifications_df.orderBy("msg_offset").collect()]
    assert actual == [text and Decimal(text) for text in expected_prices.values()]
