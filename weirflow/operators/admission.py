"""Validation of collector requests and conversion of accepted requests to messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    lit,
    map_keys,
    when,
)

from weirflow.frames import evaluate_once
from weirflow.functions.headers import build_numeric_header
from weirflow.functions.keys import extract_message_key
from weirflow.functions.messages import is_strict_json, parse_strict_object
from weirflow.functions.nested import content_digest
from weirflow.functions.values import total, utc_hour
from weirflow.operators.ordering import (
    with_running_aggregates,
    number_rows,
    running_sum,
    slice_by_range,
)
from weirflow.topics import ALLOWED_TOPICS

REQUEST_ID_HEADER = "request-id"
_ARRIVAL_ORDER = ("received_at", "request_id")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate on request_id, since the capture can record a request more than once."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(
    requests: DataFrame, topics: Sequence[str] = ALLOWED_TOPICS
) -> DataFrame:
    """Add `is_accepted`, `refusal`, `msg_key` and `field_count` to each request.

    A request is accepted (`refusal` is null) if its path is an allowed topic and its body is a
    single strict JSON object. Accepted bodies are parsed only once. Rejected requests have a null
    key and field count.
    """
    body, fields = col("body"), col("fields")
    is_allowed = col("path_name").isin(*topics)
    is_accepted = fields.isNotNull()
    rejection_reason = (
        when(is_accepted, None)
        .when(~is_allowed, "invalid_path")
        .when(body.isNull() | (body == ""), "no_body")
        .when(is_strict_json(body), "not_object")
        .otherwise("malformed")
    )
    validation_columns = {
        "is_accepted": is_accepted,
        "refusal": rejection_reason,
        "msg_key": when(is_accepted, extract_message_key(body, fields).cast("binary")),
        "field_count": array_size(array_distinct(map_keys(fields))),
    }
    parsed = evaluate_once(
        requests, "fields", when(is_allowed, parse_strict_object(body))
    )
    return parsed.withColumns(validation_columns).drop("fields")


def get_rejected_requests(validated_requests: DataFrame) -> DataFrame:
    """Return rejected requests with their rejection reasons."""
    return validated_requests.filter("NOT is_accepted").select(
        "request_id", "received_at", "path_name", "body", col("refusal").alias("reason")
    )


def build_accepted_messages(validated_requests: DataFrame) -> DataFrame:
    """Convert accepted requests to publishable messages with a request ID header for tracing."""
    return validated_requests.filter("is_accepted").select(
        col("path_name").alias("topic"),
        "msg_key",
        col("body").cast("binary").alias("msg_value"),
        col("received_at").alias("msg_time"),
        build_numeric_header(REQUEST_ID_HEADER, col("request_id")).alias("headers"),
        col("request_id").alias("sequence"),
    )


def count_requests_by_hour(validated_requests: DataFrame) -> DataFrame:
    """Count requests, accepted requests and fields by hour and topic (`other` if unknown)."""
    topic = when(col("refusal") == "invalid_path", "other").otherwise(col("path_name"))
    hour_start = utc_hour(col("received_at"))
    return validated_requests.groupBy(
        hour_start.alias("hour_start"), topic.alias("topic")
    ).agg(
        count("*").alias("requests"),
        count("field_count").alias("published"),
        total("field_count").alias("total_fields"),
    )


def build_receipt_log(requests: DataFrame) -> DataFrame:
    """Return accepted requests with field counts, numbered globally from 1 in arrival order."""
    accepted = (
        validate_requests(requests)
        .filter("is_accepted")
        .select(
            "request_id", "received_at", col("path_name").alias("topic"), "field_count"
        )
        .distinct()
    )
    numbered = number_rows(
        slice_by_range(accepted, [], _ARRIVAL_ORDER), [], _ARRIVAL_ORDER, "request_no"
    )
    return numbered.select("request_id", "topic", "request_no", "field_count")


def find_unpublished(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return accepted requests missing from the log; `log_copies` counts same-content records.

    Requests and records are matched by topic and content. If the log has m matching records, the
    first m requests count as published. Only digests are shuffled, and a running count over the
    union of both sides replaces a join, so heavily duplicated content does not cause skew.
    """
    accepted = (
        validate_requests(requests)
        .filter("is_accepted")
        .select(
            "path_name", content_digest(col("body")).alias("content"), *_ARRIVAL_ORDER
        )
        .distinct()
    )
    log_counts = (
        evaluate_once(records, "content", content_digest(col("msg_value")))
        .filter(col("content").isNotNull())
        .groupBy(col("topic").alias("path_name"), "content")
        .agg(count("*").alias("copies"))
    )
    match_keys = ["path_name", "content"]
    combined = slice_by_range(
        accepted.unionByName(log_counts, allowMissingColumns=True),
        match_keys,
        _ARRIVAL_ORDER,
    )
    running_counts = {
        "place": running_sum(col("request_id").isNotNull().cast("int")),
        "logged": running_sum(coalesce("copies", lit(0))),
    }
    return (
        with_running_aggregates(combined, match_keys, _ARRIVAL_ORDER, running_counts)
        .withColumnRenamed("logged_overall", "log_copies")
        .filter(col("place") > col("log_copies"))
        .select("request_id", "path_name", "received_at", "log_copies")
    )
