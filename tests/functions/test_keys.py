import json
import random

from tests.support import plain
from tests.support.compare import assert_evaluates_to
from weirflow.functions.keys import (
    extract_message_key,
    murmur2,
    kafka_partition_hash,
    string_key,
)
from weirflow.functions.messages import parse_field_map

EDGE_CASE_IDS = [
    "com.x",
    "",
    "41",
    "true",
    "null",
    "[a]",
    '{"a":1}',
    'é😀"\\\n\x1f\x7f',
    "\\u00C9",
    "a/b",
]


def key_of(message):
    return extract_message_key(message, parse_field_map(message))


def test_message_key_matches_json_dumps_of_bundle_id(spark):
    bundle_ids = [
        *EDGE_CASE_IDS,
        None,
        41,
        -1.5,
        True,
        [],
        [1, "a,b"],
        {"z": {"é": None}, "a": 'x":y'},
    ]
    expected = {
        json.dumps(
            {"bundle_id": bundle_id}, ensure_ascii=False, separators=(",", ":")
        ): json.dumps(bundle_id)
        for bundle_id in bundle_ids
    }
    assert_evaluates_to(spark, key_of, expected)


def test_message_key_uses_last_top_level_bundle_id(spark):
    expected = {
        "{}": '"no bundle id"',
        '{"Bundle_Id": "x", "data": {"bundle_id": "x"}}': '"no bundle id"',
        '{"bundle_id": "a", "bundle_id": 5, "other": 1}': "5",
        '{"bundle_id": 5, "bundle_id": "5"}': '"5"',
        '{"bundle_id": "a", "bundle_id": null}': "null",
    }
    assert_evaluates_to(spark, key_of, expected)


def test_stored_bundle_id_is_always_serialized_as_json_string(spark):
    assert_evaluates_to(
        spark, string_key, {text: json.dumps(text) for text in EDGE_CASE_IDS}
    )


def test_murmur2_matches_published_test_vectors(spark):
    signed_hashes = {b"21": -973932308, b"foobar": -790332482, b"abc": 479470107}
    assert_evaluates_to(
        spark,
        murmur2,
        {key: value % 2**32 for key, value in signed_hashes.items()},
        "binary",
    )


def test_partition_hash_matches_kafka_producer_for_arbitrary_keys(spark):
    keys = [random.Random(length).randbytes(length) for length in (*range(40), 5_000)]
    keys += [bytes(range(256)), b"\0" * 5, b"\xff" * 7]
    expected = {key: plain.get_partition_for_key(key, 1_000_003) for key in keys} | {
        None: None
    }
    assert_evaluates_to(
        spark, lambda key: kafka_partition_hash(key) % 1_000_003, expected, "binary"
    )
