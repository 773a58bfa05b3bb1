"""Builders for test input rows. All IDs, apps and addresses are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from typing import Any

from weirflow.topics import APP_TOPIC

Row = dict[str, Any]

# The declared columns that the stored events do not have yet.
ADDED_COLUMNS = (
    "store_product_page",
    "engagement_type",
    "ad_personalization_enabled",
    "ad_user_data_enabled",
    "raw_consent_data",
    "gdpr_applies",
)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


NOON = at("2025-02-10 12:00")


def format_event_time(time: datetime) -> str:
    """Format a datetime as an app event timestamp."""
    return time.replace(tzinfo=None).isoformat(" ", "milliseconds")


def event(*omitted_fields: str, **fields: Any) -> Row:
    """Build an app event with every required field except those in `omitted_fields`."""
    payload = {
        "appsflyer_id": "install-1",
        "bundle_id": "com.example.a",
        "app_id": "id1",
        "event_name": "app_open",
        "event_time": format_event_time(NOON),
        **fields,
    }
    return {
        name: value for name, value in payload.items() if name not in omitted_fields
    }


def make_order_change(**fields: Any) -> Row:
    """Build a valid state change for a store order."""
    return {
        "order_id": "order-1",
        "bundle_id": "com.example.a",
        "order_state": "purchased",
        "changed_at": "2025-02-10T12:00:00Z",
        "quantity": 1,
        **fields,
    }


def record(
    offset: int,
    message: Row | str | bytes | None,
    topic: str = APP_TOPIC,
    partition: int = 0,
    key: str | bytes | None = '"com.example.a"',
    time: datetime = NOON,
    headers: list | None = None,
) -> Row:
    return {
        "msg_offset": offset,
        "topic": topic,
        "partition_no": partition,
        "msg_key": _as_bytes(key),
        "msg_value": _as_bytes(message),
        "msg_time": time,
        "timestamp_type": 0,
        "headers": headers,
    }


def make_request(
    request_id: int,
    body: Row | str | None,
    path: str = APP_TOPIC,
    time: datetime = NOON,
) -> Row:
    return {
        "request_id": request_id,
        "received_at": time,
        "path_name": path,
        "remote_ip": None,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def _as_bytes(content: Row | str | bytes | None) -> bytes | None:
    text = json.dumps(content) if isinstance(content, dict) else content
    return text.encode() if isinstance(text, str) else text
