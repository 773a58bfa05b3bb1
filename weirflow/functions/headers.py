"""Helpers for record headers: ordered arrays of (key, value) that allow duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit, struct, transform, when

from weirflow.functions.values import as_text


def build_numeric_header(key: str, number: Column) -> Column:
    """Build a single-header array whose value is a number encoded as decimal digits."""
    value = number.cast("string").cast("binary")
    return array(struct(lit(key).alias("key"), value.alias("value")))


def get_numeric_header(headers: Column, key: str) -> Column:
    """Return the first header value for `key` as a bigint, or null if missing or invalid."""
    header = get(F.filter(headers, lambda header: header["key"] == key), 0)
    return header["value"].cast("string").try_cast("bigint")


def decode_headers(headers: Column) -> Column:
    """Decode each header value as a UTF-8 string."""

    def decode_header(header: Column) -> Column:
        decoded = struct(
            header["key"].alias("key"), as_text(header["value"]).alias("value")
        )
        return when(header.isNotNull(), decoded)

    return transform(headers, decode_header)
