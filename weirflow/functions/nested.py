"""Leaf counting and content hashing for arbitrarily nested JSON messages.

No built-in expression recurses to arbitrary depth, so both run in Python over Arrow batches. This
module imports nothing from the package and is pickled by value, so executors do not need the
library installed.
"""

import hashlib
import json
import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_COUNTS_SCHEMA = (
    "topic string, leaf_path string, json_kind string, leaves bigint, records bigint"
)

_STRING_LITERAL_PATTERN = re.compile(
    r""" "(?:[^"\\]|\\.)*+"? | '((?:[^'\\]|\\.)*+)('?) """, re.VERBOSE
)
_MAX_DIGITS = 1_000


@dataclass(frozen=True)
class _Decimal:
    """The exact value digits * 10**power, normalized so that `digits` has no trailing zeros."""

    digits: int
    power: int


_LEAF_KINDS = {
    str: "string",
    int: "number",
    _Decimal: "number",
    bool: "boolean",
    type(None): "null",
    dict: "empty",
    list: "empty",
}


def _normalize_number(number_text: str) -> int | _Decimal:
    mantissa, _, exponent = number_text.lower().partition("e")
    integer_part, _, fractional_part = mantissa.partition(".")
    digits = (integer_part + fractional_part).rstrip("0")
    if digits in ("", "-"):
        return 0
    power = int(exponent or 0) + len(integer_part) - len(digits)
    is_integer = 0 <= power <= _MAX_DIGITS - len(digits.lstrip("-0"))
    return int(digits) * 10 ** power if is_integer else _Decimal(int(digits), power)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _to_double_quoted(string: re.Match) -> str:
    if string[1] is None:
        return re.sub(r"\\.", lambda escape: escape[0].replace("\\'", "'"), string[0])
    replacements = {"\\'": "'", '"': '\\"'}
    content = re.sub(
        r'\\.|"', lambda match: replacements.get(match[0], match[0]), string[1]
    )
    return f'"{content}"' if string[2] else f'"{content}'


def _parse_objects(messages: pa.Array) -> Iterator[dict | None]:
    """Yield each message as a dict, or None if it is not a JSON object."""
    decode = json.JSONDecoder(
        parse_float=_normalize_number, parse_constant=_reject_constant
    ).raw_decode

    def try_parse(text: str) -> dict | None:
        try:
            return decode(text)[0] if text.startswith("{") else None
        except (ValueError, RecursionError):
            return None

    for raw in messages.to_pylist():
        text = (raw or b"").decode(errors="replace").lstrip(" \t\r\n")
        parsed = try_parse(text)
        if parsed is None and "'" in text:
            parsed = try_parse(_STRING_LITERAL_PATTERN.sub(_to_double_quoted, text))
        yield parsed


def _collect_leaves(parsed: dict) -> list[tuple[str, str]]:
    leaves = []
    stack: list[tuple[str, Any]] = list(parsed.items())
    while stack:
        path, value = stack.pop()
        kind = _LEAF_KINDS[type(value)]
        if kind != "empty" or not value:
            leaves.append((path, kind))
        elif isinstance(value, dict):
            stack.extend((f"{path}.{name}", child) for name, child in value.items())
        else:
            stack.extend((f"{path}[]", child) for child in value)
    return leaves


def _replace_lone_surrogates(path: str) -> str:
    """Replace unpaired surrogates, which are invalid in UTF-8, with '?' as Spark's parser does."""
    return path.encode(errors="replace").decode()


def count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each batch's leaves by topic, path and kind, for `mapInArrow` on (topic, msg_value)."""
    for batch in batches:
        shape_counts = Counter(
            (topic, tuple(_collect_leaves(parsed)))
            for topic, parsed in zip(
                batch["topic"].to_pylist(), _parse_objects(batch["msg_value"])
            )
            if parsed
        )
        leaf_counts, record_counts = Counter(), Counter()
        for (topic, shape), message_count in shape_counts.items():
            for leaf, occurrences in Counter(shape).items():
                leaf_counts[topic, leaf] += message_count * occurrences
                record_counts[topic, leaf] += message_count
        rows = [
            (
                topic,
                _replace_lone_surrogates(path),
                kind,
                count,
                record_counts[topic, (path, kind)],
            )
            for (topic, (path, kind)), count in leaf_counts.items()
        ]
        if rows:
            column_names = ["topic", "leaf_path", "json_kind", "leaves", "records"]
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], names=column_names
            )


def _compute_digests(messages: pa.Array) -> pa.Array:
    def serialize_decimal(number: _Decimal) -> list:
        # Messages cannot contain NaN, so this encoding cannot collide with a real array.
        return [math.nan, number.digits, number.power]

    encode = json.JSONEncoder(
        sort_keys=True, check_circular=False, default=serialize_decimal
    ).encode
    digests = [
        None if parsed is None else hashlib.sha256(encode(parsed).encode()).digest()
        for parsed in _parse_objects(messages)
    ]
    return pa.array(digests, pa.binary())


def content_digest(message: Column) -> Column:
    """Hash the canonical form of a JSON object; null if the message is not an object.

    Key order, whitespace, escaping and number formatting do not affect the digest at any depth.
    """
    return arrow_udf(_compute_digests, "binary")(message.cast("binary"))
