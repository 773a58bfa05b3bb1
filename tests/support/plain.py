"""Row-by-row reference implementations of the job logic in plain, unoptimized Python."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import datetime
from typing import Any

from tests.support.captures import Capture
from tests.support.rows import Row, at
from weirflow.topics import ALLOWED_TOPICS, APP_TOPIC, EVENT_KEY_FIELDS


def decode_text(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode(errors="replace")


def parse_json_object(message: str | bytes | None) -> Row | None:
    """Parse the JSON object at the start of a message, allowing single or double quotes."""
    text = (
        decode_text(message) if isinstance(message, bytes) else message or ""
    ).lstrip(" \t\r\n")
    try:
        content, _ = json.JSONDecoder().raw_decode(
            _normalize_quotes(text) if "'" in text else text
        )
    except ValueError:
        return None
    return content if isinstance(content, dict) else None


def _normalize_quotes(text: str) -> str:
    parts = []
    open_quote = None
    characters = iter(text)
    for character in characters:
        if open_quote and character == "\\":
            escaped = next(characters, "")
            parts.append(escaped if escaped == "'" else character + escaped)
        elif character == open_quote or (not open_quote and character in "'\""):
            open_quote = None if open_quote else character
            parts.append('"')
        else:
            parts.append('\\"' if character == '"' else character)
    return "".join(parts)


def field_text(value: Any) -> str | None:
    if value is None or isinstance(value, str):
        return value
    compact = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub("[\U00010000-\U0010ffff]", _escape_surrogate_pair, compact)


def _escape_surrogate_pair(character: re.Match) -> str:
    return json.dumps(character[0]).strip('"').upper().replace("U", "u")


def parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}", text or "", re.ASCII):
        return None
    try:
        return at(text)
    except ValueError:
        return None


def get_message_key(content: Row) -> str:
    return (
        json.dumps(content["bundle_id"]) if "bundle_id" in content else '"no bundle id"'
    )


def murmur2(data: bytes) -> int:
    """Compute the unsigned MurmurHash2 with the seed used by Kafka producers."""

    def multiply_by_m(value: int) -> int:
        return value * 0x5BD1E995 % 2**32

    state = 0x9747B28C ^ len(data)
    for start in range(0, len(data), 4):
        chunk = data[start : start + 4]
        word = int.from_bytes(chunk, "little")
        if len(chunk) == 4:
            state = multiply_by_m(state) ^ multiply_by_m(
                multiply_by_m(word) ^ multiply_by_m(word) >> 24
            )
        else:
            state = multiply_by_m(state ^ word)
    state = multiply_by_m(state ^ state >> 13)
    return state ^ state >> 15


def get_partition_for_key(key: bytes, num_partitions: int) -> int:
    return murmur2(key) % 2**31 % num_partitions


def identity(fields: Row) -> tuple:
    return tuple(field_text(fields.get(name)) for name in EVENT_KEY_FIELDS)


def position(row: Row) -> tuple[int, int]:
    return row["partition_no"], row["msg_offset"]


def group_rows(
    rows: Iterable[Row], key: Callable[[Row], Hashable]
) -> dict[Any, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def read_log_records(capture: Capture, topic: str | None = None) -> list[Row]:
    """Return the records of one or all topics, with the parsed object (or None) as `content`."""
    return [
        {**row, "content": parse_json_object(row["msg_value"])}
        for row in capture.rows("topic_log")
        if topic in (None, row["topic"])
    ]


def split_app_records(capture: Capture) -> tuple[list[Row], list[Row]]:
    """Split app event records into valid and invalid records."""
    records = read_log_records(capture, APP_TOPIC)
    by_validity = group_rows(
        records, lambda row: None not in identity(row["content"] or {})
    )
    return by_validity.get(True, []), by_validity.get(False, [])


def parse_strict_object(body: str | None) -> Row | None:
    """Parse the entire body as a standards-compliant JSON object, or return None."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        content = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return content if isinstance(content, dict) else None


def get_accepted_requests(capture: Capture) -> list[Row]:
    """Return accepted requests, deduplicated by ID, with the parsed body as `content`."""
    requests = {
        row["request_id"]: row for row in capture.rows("collector_requests")
    }.values()
    parsed = (
        {**request, "content": parse_strict_object(request["body"])}
        for request in requests
    )
    return [
        r
        for r in parsed
        if r["path_name"] in ALLOWED_TOPICS and r["content"] is not None
    ]


def get_timestamped_events(capture: Capture) -> list[Row]:
    """Return stored events that have an install ID and a valid event time, parsed into `at`."""
    rows = (
        {**row, "at": parse_timestamp(row["event_time"])}
        for row in capture.rows("stored_events")
    )
    return [row for row in rows if row["appsflyer_id"] and row["at"]]
