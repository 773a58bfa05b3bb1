"""Repair quarantined app events whose required fields are nested, misnamed or can be looked up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    lit,
    replace,
    struct,
    when,
)

from weirflow.frames import evaluate_once, get_first_per_key
from weirflow.functions.messages import get_field_kind, members, parse_string_fields
from weirflow.functions.values import ascii_lower, bind
from weirflow.operators.joins import salted_lookup_join
from weirflow.operators.validation import flatten, validate
from weirflow.storage import materialize
from weirflow.topics import APP_EVENTS, EVENT_KEY_FIELDS

WRAPPER_FIELD = "data"


def usual_bundle_ids(events_df: DataFrame) -> DataFrame:
    """Return the most frequent bundle id for each app_id, breaking ties by the smallest id."""
    bundle_counts_df = events_df.groupBy(
        "app_id", col("bundle_id").alias("usual_bundle_id")
    ).count()
    frequency_order = [-col("count"), "usual_bundle_id"]
    return get_first_per_key(
        bundle_counts_df, ["app_id"], frequency_order, ["usual_bundle_id"]
    )


def repair_rejects(rejects_df: DataFrame, bundle_ids_df: DataFrame) -> DataFrame:
    """Return each quarantined row as `reject`, with recovered required fields and a `repaired` flag.

    Three repairs are tried in order: unwrap a message nested in `data`; match required field names
    ignoring case and underscores; look up a missing bundle id in `bundle_ids_df`, the output of
    `usual_bundle_ids`.
    """
    unwrapped_df = evaluate_once(
        rejects_df, "message", _unwrap_message(col("json_data_string"))
    )
    candidates_df = evaluate_once(
        unwrapped_df, "candidates", _find_candidate_fields(col("message"))
    )
    normalized_df = candidates_df.select(
        struct(*rejects_df.columns).alias("reject"),
        "message",
        *(_select_best_candidate(name).alias(name) for name in EVENT_KEY_FIELDS),
    )
    return (
        salted_lookup_join(
            materialize(normalized_df, "mended-rejects"),
            bundle_ids_df,
            ["app_id"],
            "left",
        )
        .withColumn("bundle_id", coalesce("bundle_id", "usual_bundle_id"))
        .withColumn("repaired", concat(*EVENT_KEY_FIELDS).isNotNull())
        .select("reject", "message", "repaired", *EVENT_KEY_FIELDS)
    )


def get_repaired_rows(repair_results_df: DataFrame) -> DataFrame:
    """Parse the repaired messages into destination table rows with all declared columns."""
    non_key_table = APP_EVENTS.without(*EVENT_KEY_FIELDS)
    parsed_df = validate(repair_results_df.filter("repaired"), non_key_table, "message")
    return flatten(parsed_df, *EVENT_KEY_FIELDS)


def get_remaining_rejects(repair_results_df: DataFrame) -> DataFrame:
    """Return the quarantined rows that could not be repaired, unchanged."""
    return repair_results_df.filter(~col("repaired")).select("reject.*")


def _unwrap_message(message: Column) -> Column:
    def select_payload(envelope: Column) -> Column:
        payload = envelope[WRAPPER_FIELD]
        is_wrapped = (
            payload.isNotNull()
            & coalesce(*(envelope[name] for name in EVENT_KEY_FIELDS)).isNull()
            & (get_field_kind(message, WRAPPER_FIELD) == "object")
        )
        return when(is_wrapped, payload).otherwise(message)

    return bind(
        parse_string_fields(message, [*EVENT_KEY_FIELDS, WRAPPER_FIELD]), select_payload
    )


def _normalize_field_name(name: Column) -> Column:
    return ascii_lower(replace(name, lit("_"), lit("")))


def _find_candidate_fields(message: Column) -> Column:
    """Return non-null JSON members matching a required field name, ignoring case and underscores."""
    name_pattern = "|".join(
        "_*".join(name.replace("_", "")) for name in EVENT_KEY_FIELDS
    )
    matches = members(
        message, named=lambda name: name.rlike(rf"(?i)\A_*({name_pattern})_*\z")
    )
    return F.filter(matches, lambda member: member["text"].isNotNull())


def _select_best_candidate(name: str) -> Column:
    exact_matches = F.filter("candidates", lambda member: member["name"] == name)
    normalized_matches = F.filter(
        "candidates",
        lambda member: _normalize_field_name(member["name"])
        == _normalize_field_name(lit(name)),
    )
    return coalesce(
        array_min(exact_matches)["text"], array_min(normalized_matches)["text"]
    )
