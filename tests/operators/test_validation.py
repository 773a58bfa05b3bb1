"""Tests for record validation and the good/bad row split, using valid and malformed messages."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support.captures import make_dataframe
from tests.support.compare import count_values, collect_rows
from tests.support.rows import at, record
from weirflow.declarations import DeclaredTable, optional, required
from weirflow.operators.validation import (
    bad_rows,
    flatten,
    good_rows,
    required_probe,
    validate,
)
from weirflow.topics import APP_TOPIC

TWO_COLUMN_TABLE = DeclaredTable(
    "pair", (required("json_col1"), required("json_col2", "INTEGER"))
)


def validate_messages(spark, messages, table=TWO_COLUMN_TABLE, **envelope):
    records = [
        record(offset, message, **envelope) for offset, message in enumerate(messages)
    ]
    return validate(make_dataframe(spark, "topic_log", records), table)


def test_required_probe_is_null_iff_record_is_invalid(spark):
    # Map each message to its expected (json_col1, json_col2, probe) values.
    expected = {
        "{'json_col1': 'hello', 'json_col2': 32}": ("hello", 32, "hello32"),
        "{'json_col1': 'hello', 'json_col2': 'world'}": ("hello", None, None),
        "{'json_col1': 'hello', 'json_col2': null}": ("hello", None, None),
        "{'json_col1': 'hello'}": ("hello", None, None),
        "{'json_col1': 'hello','json_col2': 0}": ("hello", 0, "hello0"),
        "{'json_col1': 'hello','json_col2': }": (None, None, None),
        '{"json_col1": "", "json_col2": 1}': ("", 1, "1"),
        '{"json_col1": "   ", "json_col2": 1}': ("   ", 1, "   1"),
        None: (None, None, None),
    }
    probe = required_probe(TWO_COLUMN_TABLE).alias("probe")
    rows = collect_rows(
        flatten(validate_messages(spark, expected), "msg_offset", "is_good", probe)
    )
    rows.sort(key=lambda row: row["msg_offset"])
    actual = [(row["json_col1"], row["json_col2"], row["probe"]) for row in rows]
    assert actual == list(expected.values())
    assert [row["is_good"] for row in rows] == [
        row["probe"] is not None for row in rows
    ]


def test_good_rows_contain_only_declared_columns(spark):
    table = DeclaredTable(
        "clashing", (required("topic"), optional("msg_key"), optional("a.b"))
    )
    message = {"topic": "own", "msg_key": "own too", "a.b": 1, "a": {"b": 2}}
    rows = collect_rows(good_rows(validate_messages(spark, [message, {}], table)))
    assert rows == [{"topic": "own", "msg_key": "own too", "a.b": "1"}]


def test_all_records_are_valid_when_no_fields_are_required(spark):
    table = DeclaredTable("lax", (optional("word"),))
    assert count_values(
        validate_messages(spark, ["{", None, {"word": "hi"}], table), "is_good"
    ) == {True: 3}


def test_quarantined_rows_preserve_raw_text_and_have_no_nulls(spark):
    quarantined_df = bad_rows(
        validate_messages(spark, [None, b" {\xff"], key=None),
        processed_at=lit(at("2025-03-01 23:30")),
    )
    assert count_values(
        quarantined_df, "json_data_string", "error_reason", "path", "event_time"
    ) == {
        ("", "Required fields are missing", "", date(2025, 3, 1)): 1,
        (" {\ufffd", "Required fields are missing", "", date(2025, 3, 1)): 1,
    }


def test_path_defaults_to_message_key_and_can_use_topic(spark):
    validated_df = validate_messages(spark, [{}], key='"com.x"')
    assert count_values(bad_rows(validated_df), "path") == {'"com.x"': 1}
    assert count_values(bad_rows(validated_df, path_from="topic"), "path") == {
        APP_TOPIC: 1
    }
    with pytest.raises(ValueError, match="path_from"):
        bad_rows(validated_df, path_from="header")
