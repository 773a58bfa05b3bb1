"""Generate a small capture covering the edge cases that the table schemas allow.

The data is skewed, with one install sending a third of the events. It also includes tied and
boundary timestamps and many unusual values. All data, including the deliberately malformed
messages, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from itertools import count

from tests.support.rows import (
    Row,
    at,
    event,
    make_order_change,
    record,
    make_request,
    format_event_time,
)
from weirflow.declarations import DeclaredTable, generated_key, optional
from weirflow.topics import APP_TOPIC, APPLE_TOPIC, DEFAULT_DECLARATIONS, PLAY_TOPIC

FREEFORM_TOPIC = "free-form"
FREEFORM_TABLE = DeclaredTable(
    "freeform",
    (
        generated_key(),
        optional("user.tier"),
        optional("n", "INTEGER"),
        optional("d", "date"),
    ),
)

_VALID_JSON = json.dumps(event())
_VALID_JSON_FIELDS = _VALID_JSON[1:-1]
EDGE_CASE_MESSAGES = [
    None,
    "",
    " \n",
    "null",
    "41",
    '"text"',
    "{}",
    f"[{_VALID_JSON}]",
    _VALID_JSON[:-1],
    f"{{{_VALID_JSON_FIELDS},}}",
    f'{{{_VALID_JSON_FIELDS}, "custom_data": {{"cut":',
    f'{{{_VALID_JSON_FIELDS}, "unknown": {{"cut": ',
    f'{{{_VALID_JSON_FIELDS}, "custom_data": "raw\nbreak"}}',
    f"\r\n\t {_VALID_JSON} \n",
    f"{_VALID_JSON} and more",
    f"{_VALID_JSON}]",
    f"{_VALID_JSON},{_VALID_JSON}",
    _VALID_JSON.replace('"', "'"),
    f"""{{{_VALID_JSON_FIELDS}, 'city': 'say "hi"', "campaign": "it's"}}""",
    f'{{{_VALID_JSON_FIELDS}, "app_id": null}}',
    f'{{"app_id": null, "bundle_id": 1, {_VALID_JSON_FIELDS}}}',
    f'{{{_VALID_JSON_FIELDS}, "gr\\u00f6\\u00dfe": 1.50, "Campaign": "x", "user.tier": null}}',
    f'{{{_VALID_JSON_FIELDS}, "key": 1, "value": 2, "topic": 3, "row_id": 4, "is_good": false}}',
    f'{{{_VALID_JSON_FIELDS}, "event_value": {{"z": [1, "é", {{}}, []], "a": null}}, "wifi": true}}',
    json.dumps(event(appsflyer_id="", bundle_id=" ", app_id=41)),
    json.dumps(event(bundle_id={"b": [1, "x:y"], "a": "ü"})),
    json.dumps(event(bundle_id="41")),
    json.dumps(event(bundle_id=None)),
    json.dumps(event("bundle_id")),
    json.dumps(event("bundle_id", app_id="unheard-of")),
    json.dumps(event("event_name", eventName="b", EVENT_NAME="a", Event_Name=None)),
    json.dumps({"data": event("app_id", appId="id2")}),
    json.dumps({"data": _VALID_JSON}),
    json.dumps({"data": event(), "app_id": "id1"}),
]
_FREE_TEXTS = [
    None,
    "",
    " pad ",
    "null",
    "\\N",
    'a,"b"',
    "end\\",
    "a\r\nb\n",
    "#é😀",
    "x" * 70_000,
]
# The last two IDs sort differently in code point order and UTF-16 order.
_EDGE_CASE_INSTALL_IDS = {37: "", 38: "install-😀", 39: "install-\uffee"}
_EVENT_NAMES = [
    "install",
    "app_open",
    "view_item",
    "add_to_cart",
    "purchase",
    "refund",
    "Install",
]
_EDGE_CASE_TIMESTAMPS = [
    "",
    "2025-02-30 00:00:00.000",
    "2025-01-20 10:00:00",
    "2025-01-20 10:00:00.000\n",
    "1969-12-31 23:59:59.999",
    "2036-02-07 06:28:16.000",
]
_AMOUNTS = [
    None,
    "",
    "0",
    "4.99",
    "-1.5",
    "1e3",
    "1.",
    "999999999999.999999",
    "1234567890123",
]
_EVENT_VALUES = [
    None,
    "",
    '{"sku": "a", "price": 0, "level": 3}',
    "{'sku': '', 'price': 1.5e1, 'level': 1.0}",
    '{"sku": 7, "price": "1", "level": 2147483648}',
    '{"order_id": 5, "lines": [{"sku": "a", "units": 2, "price": 1}, 3, null, {"units": "2"}]}',
    '{"order_id": "o", "lines": ["{\\"sku\\": \\"quoted\\"}", [{"sku": "deep"}]]}',
    '{"order_id": "o", "lines": "[{}]"}',
    '{"order_id": "o", "lines": {"sku": "a"}}',
    '{"order_id": "o", "lines": [{"sku": ',
]
_HEADERS = [
    None,
    [],
    [
        {"key": "via", "value": b"b"},
        {"key": "via", "value": b"a"},
        {"key": "via", "value": None},
    ],
    [None, {"key": None, "value": b""}, {"key": "", "value": "é".encode()}],
    [{"key": "trace", "value": None}],
]


def make_edge_case_tables() -> dict[str, list[Row]]:
    """Generate deterministic rows for every table, keyed by table name."""
    chance = random.Random(7)
    log = _log(chance)
    declared_columns = _make_declared_columns()
    return {
        "topic_log": log,
        "collector_requests": _make_requests(chance, log),
        "stored_events": _make_stored_events(chance, log),
        "stored_rejects": _make_stored_rejects(chance),
        "checkpoint_offsets": _make_checkpoints(chance),
        "declared_columns": declared_columns,
        "catalog_columns": _make_catalog(chance, declared_columns),
    }


def _random_timestamp(
    chance: random.Random, start_date: str, num_days: int
) -> datetime:
    return at(start_date) + timedelta(
        days=chance.randrange(num_days), minutes=30 * chance.randrange(6)
    )


def _make_event(chance: random.Random, time: datetime) -> Row:
    choice = chance.choice
    install_index = 0 if chance.random() < 1 / 3 else chance.randrange(40)

    def sparse_choice(*values: str) -> str | None:
        return choice(values) if chance.random() < 0.1 else None

    return event(
        appsflyer_id=_EDGE_CASE_INSTALL_IDS.get(
            install_index, f"install-{install_index}"
        ),
        bundle_id=["com.example.a", "com.example.b", 'com.é"x', "  "][
            install_index % 4
        ],
        app_id=f"id{install_index % 3}",
        event_name=choice(_EVENT_NAMES),
        event_time=(
            choice(_EDGE_CASE_TIMESTAMPS)
            if chance.random() < 0.05
            else format_event_time(time)
        ),
        customer_user_id=sparse_choice(
            "guest", "0", "-1", "", f"user-{install_index // 2}", f"ab-{install_index}"
        ),
        advertising_id=sparse_choice("0000-00", "", f"AB-{(install_index + 1) // 2}"),
        idfa=sparse_choice("-", f"ab-{(install_index + 1) // 2}", "É", "é"),
        platform=choice(["android", "android", "ios", None, ""]),
        media_source=choice([None, "", "organic", "net_a", "net_b"]),
        campaign=choice([None, "", "spring"]),
        contributor_1_media_source=choice([None, "", "net_a"]),
        contributor_3_media_source=choice([None, "net_a", "net_c"]),
        af_siteid=choice([None, "site-1"]),
        af_cost_value=choice(_AMOUNTS),
        af_cost_currency=choice(["USD", "USD", "usd", None]),
        attributed_touch_type=choice(["click", "click", "impression"]),
        attributed_touch_time=format_event_time(
            time - timedelta(seconds=choice([-1, 9.999, 10, 600]))
        ),
        install_time=sparse_choice(*_EDGE_CASE_TIMESTAMPS),
        event_revenue_usd=choice(_AMOUNTS),
        wifi=choice([None, "true", "false", "TRUE", ""]),
        country_code=choice([None, "DE", "de", "DEU", "DE\n"]),
        city=sparse_choice(*_FREE_TEXTS[:-1]),
        custom_data=sparse_choice(*_FREE_TEXTS),
        event_value=choice(_EVENT_VALUES),
    )


def _make_app_message(chance: random.Random, time: datetime) -> Row:
    message = _make_event(
        chance, time - timedelta(minutes=chance.choice([-30, 0, 0, 1440, 1441]))
    )
    message["gdpr_applies"] = chance.choice([None, True, ""])
    if message["event_name"] == "purchase":
        order = {"order_id": chance.choice([None, "order-0", "order-0", "order-1"])}
        message["event_value"] = chance.choice([order, json.dumps(order)])
    # Simulate broken releases on these days: most messages are missing a required field.
    if chance.random() < (0.8 if time.day in (16, 19) else 0.05):
        del message[chance.choice(["app_id", "event_time"])]
    return message


def _make_order_message(chance: random.Random, time: datetime) -> Row:
    choice = chance.choice
    token = chance.randrange(40)
    timestamp_variants = [
        f"{time:%Y-%m-%dT%H:%M:%S}{suffix}" for suffix in ("", "Z", ".250+05:30")
    ]
    return make_order_change(
        order_id=f"order-{choice([0, chance.randrange(40)])}",
        bundle_id=choice(["com.example.a"] * 9 + ["com.example.b"]),
        order_state=choice(["pending", "purchased", "purchased", "refunded"]),
        changed_at=choice(
            [*timestamp_variants, int(time.timestamp()), "2025-02-30T00:00:00Z", 1.5]
        ),
        quantity=choice([1, 1, 1, 1, -(2**31), 2**31, "1", 1.0]),
        price=choice([None, 3, 0.1, "0.1", [1]]),
        price_micros=choice([10**12, "5"]),
        is_trial=choice([True, False, "true", 0]),
        expiry_date=choice(["2024-02-29", "2025-02-29", 20250301, {"day": 1}]),
        purchase_token=choice([f"token-{token}"] * 8 + ["", None]),
        linked_token=choice(
            [f"token-{token - 1}"] * 5 + [f"token-{token}", "", "token-22"]
        ),
        details=choice([None, {"lines": [{"sku": "a"}, {"sku": None}]}]),
        topic="subscriptions",
    )


def _make_apple_message(chance: random.Random, time: datetime) -> Row:
    choice = chance.choice
    return {
        "flag": choice([True, False]),
        "small": choice([1, -(2**31), None]),
        "large": choice([1, 2**31]),
        "number": choice([1, 2**40, 0.5]),
        "day": f"{time:%Y-%m-%d}",
        "moment": time.isoformat(),
        "nested": choice([{"a.b": 1, "a": {"b": [[], {}, [None]]}}, []]),
        "mixed": choice([1, "1"]),
        "never": None,
    }


def _log(chance: random.Random) -> list[Row]:
    factories = [(APP_TOPIC, _make_app_message)] * 600 + [
        (PLAY_TOPIC, _make_order_message)
    ] * 200
    messages = []
    for topic, make_message in factories + [(APPLE_TOPIC, _make_apple_message)] * 20:
        time = _random_timestamp(chance, "2025-02-13", 8)
        messages += [
            (time, topic, json.dumps(make_message(chance, time)))
        ] * chance.choice([1] * 9 + [3])
    freeform_payloads = [
        '{"user.tier": "gold", "n": 1, "d": 2}',
        '{"n": "1", "user": {"tier": 1}}',
    ]
    for topic in (APP_TOPIC, PLAY_TOPIC, FREEFORM_TOPIC):
        messages += [
            (_random_timestamp(chance, "2025-02-13", 14), topic, payload)
            for payload in EDGE_CASE_MESSAGES + freeform_payloads
        ]
    messages += [
        (at("2025-02-14"), APPLE_TOPIC, payload)
        for payload in (None, "[1]", '{"flag": ')
    ]

    # Start offsets just below powers of two so that each partition spans multiple offset buckets.
    start_offsets = [(0, 2**14 - 100)] * 3 + [(1, 2**32 - 50), (40, 2**17 - 9)]
    keys = ['"com.example.a"'] * 6 + ['"com.example.b"', '"no bundle id"', "", None]
    records, next_offsets = [], {}
    for time, topic, payload in sorted(messages, key=lambda message: message[0]):
        partition, start_offset = chance.choice(start_offsets)
        offset = next_offsets.get((topic, partition), start_offset)
        next_offsets[topic, partition] = offset + chance.choice([1] * 30 + [2, 7])
        key = chance.choice(keys)
        lateness = timedelta(
            seconds=chance.choice([0] * 20 + [600, 600.000001, 90_000])
        )
        headers = chance.choice(_HEADERS)
        records.append(
            record(offset, payload, topic, partition, key, time - lateness, headers)
        )
    records.append(record(5, event(), partition=7, key=None, time=at("2025-02-03")))
    return chance.sample(records, len(records))


def _make_requests(chance: random.Random, log: list[Row]) -> list[Row]:
    logged_messages = [
        (row["topic"], (row["msg_value"] or b"").decode()) for row in log[:80]
    ]
    equivalent_json = json.dumps(dict(reversed(event().items())), indent=1).replace(
        "id1", "\\u0069d1"
    )
    requests = [
        *logged_messages,
        *logged_messages[:20],
        *[(APP_TOPIC, equivalent_json)] * 70,
    ]
    requests += [
        (APP_TOPIC, payload)
        for payload in (*EDGE_CASE_MESSAGES, '{"a": NaN}', "1 2", "tru")
    ]
    requests += [
        (path, _VALID_JSON)
        for path in ("", f"{APP_TOPIC} ", APP_TOPIC.upper(), "other")
    ]
    request_ids = chance.sample(range(-(2**18), 2**18), len(requests))
    rows = [
        make_request(request_id, body, path, _random_timestamp(chance, "2025-03-01", 2))
        for request_id, (path, body) in zip(request_ids, requests)
    ]
    rows += rows[::9] + rows[:1] * 100
    return chance.sample(rows, len(rows))


def _make_stored_events(chance: random.Random, log: list[Row]) -> list[Row]:
    events = [
        _make_event(chance, _random_timestamp(chance, "2025-01-17", 10))
        for _ in range(700)
    ]
    payloads = (row["msg_value"] or b"" for row in log[:200])
    logged_events = (
        json.loads(payload) for payload in payloads if b"gdpr_applies" in payload
    )
    events += [
        {**e, "event_value": None}
        for e in logged_events
        if {"app_id", "event_time"} <= e.keys()
    ]
    retries = [
        {**e, "event_revenue_usd": "7", "event_source": ""} for e in events[::11]
    ]
    events += retries + events[::13] + [event()] * 100
    row_ids = chance.sample(range(2**33, 2**33 + 10**6), len(events))
    return [{**fields, "row_id": row_id} for row_id, fields in zip(row_ids, events)]


def _make_stored_rejects(chance: random.Random) -> list[Row]:
    paths = [
        "",
        '"no bundle id"',
        *(f'"com.example.{letter}"' for letter in "aaaabcdeÉ"),
    ]
    return [
        {
            "row_id": row_id,
            "json_data_string": payload or "",
            "error_reason": "Required fields are missing",
            "path": chance.choice(paths),
            "event_time": date(2025, 1, chance.choice([6, 7, 7, 7])),
        }
        for row_id, payload in zip(count(3, 2), EDGE_CASE_MESSAGES * 3)
    ]


def _make_checkpoints(chance: random.Random) -> list[Row]:
    """Generate offset ranges covering empty ranges, overlaps, gaps and partitions with no records."""
    rows = []
    partitions = [
        (APP_TOPIC, 0, 2**14 - 110),
        (APP_TOPIC, 1, 2**32 - 30),
        (APP_TOPIC, 3, 0),
    ]
    for query_name in ("good_data", "bad_data", "audit"):
        for topic, partition, start_offset in [
            *partitions,
            (PLAY_TOPIC, 0, 2**14 - 90),
        ]:
            for batch_id in range(8):
                end_offset = start_offset + chance.choice([0, 10, 40])
                planned_at = at("2025-02-04") + timedelta(minutes=batch_id)
                is_committed = batch_id not in (3, 7) and (query_name, partition) != (
                    "bad_data",
                    1,
                )
                committed_at = planned_at + timedelta(
                    milliseconds=batch_id * chance.randrange(900)
                )
                rows.append(
                    {
                        "batch_id": batch_id,
                        "query_name": query_name,
                        "topic": topic,
                        "partition_no": partition,
                        "start_offset": start_offset,
                        "end_offset": end_offset,
                        "planned_at": planned_at,
                        "committed_at": committed_at if is_committed else None,
                    }
                )
                start_offset = end_offset + chance.choice([0, 0, 0, -5, 5])
    return rows


def _make_declared_columns() -> list[Row]:
    return [
        {
            "table_name": table.name,
            "column_name": column.name,
            "ordinal": index // 2 * 3,
            "declared_type": column.declared_type,
            "is_nullable": column.nullable,
            "is_primary_key": column.primary_key,
        }
        for table in (*DEFAULT_DECLARATIONS.values(), FREEFORM_TABLE)
        for index, column in enumerate(table.columns)
    ]


def _make_catalog(chance: random.Random, declared_columns: list[Row]) -> list[Row]:
    def make_catalog_row(database: str, column: Row, **overrides: object) -> Row:
        return (
            column
            | {"database_name": database, "data_type": column["declared_type"]}
            | overrides
        )

    schema_drifts = [{}, {"data_type": "TEXT"}, {"is_nullable": False}, {"ordinal": 0}]
    return [
        *(make_catalog_row("current", column) for column in declared_columns),
        *(
            make_catalog_row("drifted", column, **chance.choice(schema_drifts))
            for column in declared_columns[3:140:2]
        ),
        *(
            make_catalog_row("shouting", c, column_name=c["column_name"].upper())
            for c in declared_columns[:3]
        ),
        make_catalog_row("unrelated", declared_columns[0], table_name="AppsflyerS2S"),
    ]
