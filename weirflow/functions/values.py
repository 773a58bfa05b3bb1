"""Parsing of timestamps, amounts and booleans from strings. Invalid values become null.

Timestamps are in UTC regardless of the session time zone.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    timestamp_seconds,
    to_json,
    transform,
    translate,
    unhex,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
# JSON and CSV writer options that preserve microsecond precision in timestamps.
UTC_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
_EVENT_TIME_PATTERN = rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\.\d{{3}}\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d(:\d\d(\.\d+)?)?{_UTC_OFFSET_PATTERN}?\z"
)
_AMOUNT_PATTERN = r"\A-?\d{1,12}(\.\d{1,6})?\z"


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it once however often it is used."""
    return transform(array(expr), lambda x: func(x))[0]


def as_text(raw: Column) -> Column:
    """Decode UTF-8 bytes as a string, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(*columns: Column | str) -> Column:
    """Hash columns with SHA-256 to avoid shuffling long strings. Null and '' hash differently."""
    return unhex(sha2(to_json(array(*columns)), 256))


def readable_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss.SSS."""
    return when(
        text.rlike(_EVENT_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def readable_amount(text: Column) -> Column:
    """Parse a decimal with an optional minus, 1 to 12 integer digits and up to 6 decimal places."""
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast("decimal(18,6)"))


def readable_flag(text: Column) -> Column:
    """Parse exactly `true` or `false` as a boolean."""
    return when(text.isin("true", "false"), text == "true")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in the exact format yyyy-MM-dd."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_time(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp, assuming UTC if it has no offset."""
    with_seconds = regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    zone_suffix = when(
        text.rlike(rf":\d\d(\.\d+)?{_UTC_OFFSET_PATTERN}\z"), ""
    ).otherwise("Z")
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        concat(with_seconds, zone_suffix).try_cast("timestamp"),
    )


def periods_since_epoch(time: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(time) / period_seconds)


def utc_date(time: Column) -> Column:
    return date_from_unix_date(periods_since_epoch(time, SECONDS_PER_DAY).cast("int"))


def utc_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        periods_since_epoch(time, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in milliseconds, rounded down."""
    return floor(micros_between(start, end).cast("decimal(20,0)") / 1000).cast("bigint")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))
