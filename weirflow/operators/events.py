"""Event preparation for reports: timestamp parsing, deduplication and joins to installs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by

from weirflow.frames import get_first_per_key
from weirflow.functions.values import readable_amount, readable_time
from weirflow.operators.joins import salted_lookup_join

INSTALL_ID = "appsflyer_id"


def with_valid_event_time(events: DataFrame) -> DataFrame:
    """Keep events with an install ID and a parseable timestamp, which is added as `event_at`."""
    return (
        events.filter(col(INSTALL_ID) != "")
        .withColumn("event_at", readable_time(col("event_time")))
        .filter(col("event_at").isNotNull())
    )


def deduplicate_events(stored_events: DataFrame) -> DataFrame:
    """Deduplicate events with valid timestamps, parsing `revenue` from the first stored row."""
    revenue = min_by(readable_amount(col("event_revenue_usd")), "row_id")
    return (
        with_valid_event_time(stored_events)
        .groupBy(INSTALL_ID, "bundle_id", "app_id", "event_name", "event_at")
        .agg(revenue.alias("revenue"))
    )


def installs(stored_events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per install with `installed_at` and `columns` from its first install event."""
    install_events = with_valid_event_time(
        stored_events.filter(col("event_name") == "install")
    )
    earliest_events = get_first_per_key(
        install_events, [INSTALL_ID], ["event_at", "row_id"], ["event_at", *columns]
    )
    return earliest_events.withColumnRenamed("event_at", "installed_at")


def get_events_for_installs(
    stored_events: DataFrame, selected_installs: DataFrame
) -> DataFrame:
    """Return deduplicated events for the given installs, enriched with the install columns."""
    return salted_lookup_join(
        deduplicate_events(stored_events),
        selected_installs,
        [INSTALL_ID],
        counted_on=stored_events,
    )
