"""JSON message parsing with Spark's built-in parser.

A message counts as an *object* if it starts with a complete JSON object; single quotes are allowed
and trailing content is ignored. Any other message has no fields. Field names are case-sensitive,
and the last occurrence of a duplicate name is used. When read *as text*, a string yields its
content and any other value yields compact JSON, in which Spark escapes characters above U+FFFF.

Text alone cannot distinguish `"41"` from `41`, and Spark's variant type rejects duplicate names.
When the JSON type of a value matters, it is therefore read from a *marked* copy of the message, in
which strings, and only strings, are prefixed with a space.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    map_values,
    replace,
    size,
    struct,
    substr,
    timestamp_seconds,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from weirflow.declarations import DeclaredColumn
from weirflow.frames import make_unique_name
from weirflow.functions.values import bind, parse_iso_date, iso_time, readable_flag

# The field in which the parser reports malformed input. It remains, always null, as the last field
# of a parsed struct of strings, because rebuilding the struct would double the parsing cost.
CORRUPT_RECORD_COLUMN = "__syntax_fault"

_LENIENT_JSON_OPTIONS = {"allowNonNumericNumbers": "false"}
_STRICT_JSON_OPTIONS = {**_LENIENT_JSON_OPTIONS, "allowSingleQuotes": "false"}
_STRING_MAP_TYPE = MapType(StringType(), StringType())
_DECIMAL_TYPE = DecimalType(38, 25)

# Minimum and maximum epoch seconds for the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    return get(F.filter(array(value), predicate), 0)


def parse_string_fields(
    message: Column, names: Sequence[str], **options: str
) -> Column:
    """Parse the named fields into a struct of strings; null if the message is not an object."""
    # Any value can be read as a string, so only syntax errors can occur with this schema. The check
    # is needed because the parser returns partial results after an error inside a nested value.
    corrupt_col = make_unique_name(
        CORRUPT_RECORD_COLUMN, {name.lower() for name in names}
    )
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, corrupt_col)]
    )
    parsed = from_json(
        message,
        schema,
        _LENIENT_JSON_OPTIONS | options | {"columnNameOfCorruptRecord": corrupt_col},
    )
    return _null_unless(parsed, lambda fields: fields[corrupt_col].isNull())


def mark_strings(message: Column) -> Column:
    """Mark strings by adding a space after every quote. Spaces after closing quotes are ignored."""
    return replace(replace(message, lit('"'), lit('" ')), lit("'"), lit("' "))


def _mark_field_name(name: str) -> str:
    return " " + name.replace('"', '" ').replace("'", "' ")


def get_field_kind(message: Column, name: str) -> Column:
    """Return the `json_kind` of a message field."""
    marked = parse_string_fields(mark_strings(message), [_mark_field_name(name)])[
        _mark_field_name(name)
    ]
    return bind(marked, json_kind)


def extract_nested_object(message: Column, name: str) -> Column:
    """Extract an object field as JSON text; null for other types, even strings containing JSON."""
    return when(
        get_field_kind(message, name) == "object",
        parse_string_fields(message, [name])[name],
    )


def extract_decimal(message: Column, name: str) -> Column:
    """Extract a field as decimal(38, 25) without converting through a float.

    Returns null unless the field is a number with an absolute value below 10^13.
    """
    marked = parse_string_fields(mark_strings(message), [_mark_field_name(name)])[
        _mark_field_name(name)
    ]
    schema = StructType([StructField(name, _DECIMAL_TYPE)])

    def parse_decimal(sent: Column) -> Column:
        # Check the approximate magnitude first, since expanding a huge exponent is extremely slow.
        magnitude = when(sent.rlike(r"\A-?\d"), F.abs(sent.try_cast("double")))
        exact_value = from_json(message, schema, _LENIENT_JSON_OPTIONS)[name]
        return when(magnitude == 0, lit(0).cast(_DECIMAL_TYPE)).when(
            magnitude < 1e13, exact_value
        )

    return bind(marked, parse_decimal)


def json_kind(marked: Column) -> Column:
    """Classify a marked value as null, string, object, array, boolean, integer or fraction."""
    return (
        when(marked.isNull(), "null")
        .when(marked.startswith(" "), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .when(_is_integer(marked), "integer")
        .otherwise("fraction")
    )


def _is_integer(marked: Column) -> Column:
    return marked.rlike(r"\A-?\d+\z")


def _unmark_string(marked: Column) -> Column:
    return when(marked.startswith(" "), substr(marked, lit(2)))


def parse_json_integer(marked: Column, int_type: str) -> Column:
    """Cast a marked value to `int` or `bigint`; null unless it is a JSON integer in range."""
    return when(_is_integer(marked), marked.try_cast(int_type))


def cast_to_declared_type(marked: Column, declared_type: str) -> Column:
    """Cast a marked value to its declared type; null on a type mismatch or if out of range."""
    match declared_type:
        case "INTEGER":
            return parse_json_integer(marked, "int")
        case "FLOAT":
            return when(marked.rlike(r"\A-?\d"), marked.try_cast("float"))
        case "BOOLEAN":
            return readable_flag(marked)
        case "DATE":
            return parse_iso_date(_unmark_string(marked))
        case "DATETIME":
            seconds = parse_json_integer(marked, "bigint")
            valid_seconds = when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds)
            return coalesce(
                bind(_unmark_string(marked), iso_time), timestamp_seconds(valid_seconds)
            )
    raise ValueError(f"Values of type {declared_type} are read as text")


def parse_message(message: Column, fields: Sequence[DeclaredColumn]) -> Column:
    """Parse the declared fields into a typed struct; null if the message is not an object.

    A value that does not match its type nulls only that field. If all fields are text, no marked
    copy is needed and the message is parsed in a single pass.
    """
    text_names = [field.sent_name for field in fields if field.is_text]
    typed_names = [
        _mark_field_name(field.sent_name) for field in fields if not field.is_text
    ]
    if (
        text_names
        and not typed_names
        and all(field.sent_as is None for field in fields)
    ):
        return parse_string_fields(message, text_names)

    def parse_by_position(text: Column, names: list[str]) -> Column:
        # Field names may differ only in case, so fields are accessed by position.
        fields_ddl = ", ".join(f"at_{index}: string" for index in range(len(names) + 1))
        return parse_string_fields(text, names).cast(f"struct<{fields_ddl}>")

    def extract_field(field: DeclaredColumn, parsed: Column) -> Column:
        if field.is_text:
            return parsed["plain"][f"at_{text_names.index(field.sent_name)}"]
        marked = parsed["marked"][
            f"at_{typed_names.index(_mark_field_name(field.sent_name))}"
        ]
        return cast_to_declared_type(marked, field.declared_type)

    def build_struct(parsed: Column) -> Column:
        values = struct(
            *(extract_field(field, parsed).alias(field.name) for field in fields)
        )
        return when(parsed["plain"].isNotNull(), values)

    plain = parse_by_position(message, text_names).alias("plain")
    marked = parse_by_position(mark_strings(message), typed_names).alias("marked")
    return bind(struct(plain, marked), build_struct)


def parse_field_map(message: Column) -> Column:
    """Parse all fields into a map of strings, keeping duplicate keys; null for a non-object."""
    return from_json(message, _STRING_MAP_TYPE, _LENIENT_JSON_OPTIONS)


def _deduplicate_fields(sent: Column) -> Column:
    names = sent["name"]

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~array_contains(F.slice(names, index + 2, size(sent)), member["name"])

    all_unique = size(array_distinct(names)) == size(sent)
    return when(all_unique, sent).otherwise(F.filter(sent, is_last_occurrence))


def field_names(message: Column) -> Column:
    """Return the distinct top-level field names; null if the message is not an object."""
    return array_distinct(map_keys(parse_field_map(message)))


def members(
    message: Column,
    *,
    marked: bool = False,
    named: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the top-level fields as an array of (name, text); null for a non-object.

    With `marked`, each member also includes its marked value, which requires a second pass. `named`
    is a predicate that filters members by name, which is cheaper than filtering the result.
    """

    def zip_with_marked(field_map: Column) -> Column:
        return arrays_zip(
            map_keys(field_map).alias("name"),
            map_values(field_map).alias("text"),
            map_values(parse_field_map(mark_strings(message))).alias("marked"),
        )

    if marked:
        entries = bind(parse_field_map(message), zip_with_marked)
    else:
        entries = map_entries(parse_field_map(message)).cast(
            "array<struct<name:string,text:string>>"
        )
    if named:
        entries = F.filter(entries, lambda member: named(member["name"]))
    return bind(entries, _deduplicate_fields)


def filled_names(message: Column) -> Column:
    """Return the names of top-level fields that are not JSON null; null for a non-object."""
    return F.filter(members(message), lambda member: member["text"].isNotNull())["name"]


def extract_object_elements(array_text: Column) -> Column:
    """Return the elements of a JSON array as JSON text, replacing non-objects with null."""
    schema = ArrayType(StringType())
    return zip_with(
        from_json(array_text, schema),
        from_json(mark_strings(array_text), schema),
        lambda text, marked: when(json_kind(marked) == "object", text),
    )


def parse_strict_object(text: Column) -> Column:
    """Parse like `parse_field_map`; null unless the entire text is one strict JSON object.

    The parser ignores trailing content. To detect it, the text is wrapped in an array and followed
    by a random sentinel that no sender can guess, which must parse as the second and last element.
    """
    sentinel = uuid.uuid4().hex
    wrapped = concat(lit("["), text, lit(f',{{"{sentinel}":0}}]'))

    def ends_with_sentinel(elements: Column) -> Column:
        return map_contains_key(get(elements, 1), sentinel)

    return _null_unless(
        from_json(wrapped, ArrayType(_STRING_MAP_TYPE), _STRICT_JSON_OPTIONS),
        ends_with_sentinel,
    )[0]


def is_strict_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value, without single quoting or trailing content.

    The parser stops after the first value, so the text is parsed inside both an object and an
    array. Trailing content other than whitespace invalidates the object or lengthens the array.
    """
    parsed_object = parse_string_fields(
        concat(lit('{"value":'), text, lit("}")), [], **_STRICT_JSON_OPTIONS
    )
    array_length = json_array_length(concat(lit("["), text, lit("]")))
    return parsed_object.isNotNull() & array_length.eqNullSafe(1)
