"""Record key encoding and Kafka partition hashing.

A key is the sender's bundle id serialized as JSON. Its exact bytes determine the partition, so the
format matches existing producers: ASCII only, with a space after each comma and colon.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    concat,
    decode,
    encode,
    get,
    lit,
    lower,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    to_json,
    transform,
    when,
)

from weirflow.functions.messages import get_field_kind
from weirflow.functions.values import as_text, bind

# The message field used as the record key, and the fallback key when that field is missing.
KEY_FIELD = "bundle_id"
MISSING_KEY = '"no bundle id"'

# Constants for the 32-bit MurmurHash2 that Kafka producers use to partition by key.
_MURMUR_SEED = 0x9747B28C
_MURMUR_MULTIPLIER = 0x5BD1E995
_LOW_32_BITS = 0xFFFFFFFF
_LOW_31_BITS = 0x7FFFFFFF

_MAYBE_NON_STRING_PATTERN = r'\A(?:[-\d{\["]|true\z|false\z)'
_UP_TO_NEXT_SEPARATOR = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^",:]++)*+[,:]'
_ESCAPE_OR_RUN = r"\\u[0-9A-Fa-f]{4}|\\.|[ -\[\]-~]+|[^ -~]+"


def _escape_non_ascii(json_text: Column) -> Column:
    def escape_token(token: Column) -> Column:
        code_units = lower(F.hex(encode(token, "UTF-16BE")))
        return (
            when(token.startswith("\\u"), lower(token))
            .when(token.rlike(r"\A[ -~]"), token)
            .otherwise(regexp_replace(code_units, "....", r"\\u$0"))
        )

    tokens = regexp_extract_all(json_text, lit(_ESCAPE_OR_RUN), 0)
    escaped = array_join(transform(tokens, escape_token), "")
    return when(json_text.rlike(r"[^ -~]|\\u"), escaped).otherwise(json_text)


def _to_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def string_key(bundle_id: Column) -> Column:
    """Encode a bundle id that is known to be a string as a record key."""
    return bind(_to_json_string(bundle_id), _escape_non_ascii)


def extract_message_key(message: Column, fields: Column) -> Column:
    """Encode a message's bundle id, of any JSON type, as a record key; `MISSING_KEY` if absent.

    `fields` is the result of `parse_field_map(message)`. The message is parsed again only if the
    id's JSON type is ambiguous from its text.
    """
    position_from_end = array_position(reverse(map_keys(fields)), KEY_FIELD).cast("int")
    is_string = get_field_kind(message, KEY_FIELD) == "string"

    def encode_key(text: Column) -> Column:
        return (
            when(
                text.isNull(),
                when(position_from_end > 0, "null").otherwise(MISSING_KEY),
            )
            .when(
                ~text.rlike(_MAYBE_NON_STRING_PATTERN) | is_string,
                _to_json_string(text),
            )
            .otherwise(regexp_replace(text, _UP_TO_NEXT_SEPARATOR, "$0 "))
        )

    last_value = get(map_values(fields), size(fields) - position_from_end)
    return bind(bind(last_value, encode_key), _escape_non_ascii)


def sender(key: Column) -> Column:
    """Decode a record key as a string, returning '' for a null key."""
    return coalesce(as_text(key), lit(""))


def murmur2(data: Column) -> Column:
    """Compute the MurmurHash2 of a binary column as an unsigned 32-bit value in a bigint."""
    characters = split(decode(data, "ISO-8859-1"), "")
    padded_bytes = concat(transform(characters, F.ascii), array_repeat(lit(0), 3))
    return bind(
        padded_bytes, lambda byte_values: _murmur2(byte_values, octet_length(data))
    )


def _murmur2(byte_values: Column, length: Column) -> Column:
    def multiply(value: Column) -> Column:
        return (value * _MURMUR_MULTIPLIER).bitwiseAND(_LOW_32_BITS)

    def xor_shift(value: Column, bits: int) -> Column:
        return bind(value, lambda x: x.bitwiseXOR(shiftright(x, bits)))

    def mix_word(state: Column, offset: Column) -> Column:
        big_endian_bytes = reverse(F.slice(byte_values, offset + 1, 4))
        word = aggregate(
            big_endian_bytes, lit(0).cast("bigint"), lambda acc, byte: acc * 256 + byte
        )
        mixed = multiply(xor_shift(multiply(word), 24))
        return (
            when(offset + 4 <= length, multiply(state).bitwiseXOR(mixed))
            .when(offset < length, multiply(state.bitwiseXOR(word)))
            .otherwise(state)
        )

    return aggregate(
        sequence(lit(0), length, lit(4)),
        length.cast("bigint").bitwiseXOR(_MURMUR_SEED),
        mix_word,
        lambda state: xor_shift(multiply(xor_shift(state, 13)), 15),
    )


def kafka_partition_hash(key: Column) -> Column:
    """Return the hash that Kafka takes modulo the partition count, or null for a null key."""
    return murmur2(key).bitwiseAND(_LOW_31_BITS)
