"""Matching of app-reported purchases to store confirmations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from weirflow.frames import cached, collect_metadata, evaluate_once
from weirflow.functions.messages import parse_string_fields
from weirflow.functions.values import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    periods_since_epoch,
)
from weirflow.operators.joins import salted_lookup_join
from weirflow.operators.ordering import (
    with_running_aggregates,
    running_min,
    running_sum,
    slice_by_range,
)
from weirflow.operators.validation import good_rows, validate
from weirflow.sinks.keyed_table import KeyedTable
from weirflow.sources.captured import open_captured_log
from weirflow.sources.log import TopicLog
from weirflow.storage import StoragePath, materialize, scratch_tables
from weirflow.streaming.control import Batch, for_each_batch
from weirflow.streaming.monitor import Monitor
from weirflow.topics import APP_EVENTS, APP_TOPIC, PLAY_TOPIC

TOLERANCE_MICROS = SECONDS_PER_HOUR * MICROS_PER_SECOND
MATCH_SCHEMA = (
    "partition_no int, msg_offset bigint, order_id string, "
    "confirmations bigint, first_confirmed_at timestamp"
)
_HOURS_PER_DAY = 24
_PURCHASE_KEY = ("partition_no", "msg_offset", "order_id")


class PurchaseMatches(Monitor):
    """Matches each Android purchase to its order's confirmations up to an hour before or after.

    A stream-stream join would pair every retried purchase with every duplicate confirmation.
    Instead, both notification types are stored in a narrow table, and each batch recomputes the
    counts for the orders and time ranges it affects, so either side can arrive first or arbitrarily
    late. The table is partitioned by day and sorted by hour, so a batch reads only nearby hours.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self._notices = StoragePath(spark, f"{self.folder}/notices")
        self._matches = KeyedTable(
            spark, f"{self.folder}/matches", MATCH_SCHEMA, _merge_matches
        )

    def start(self, log: TopicLog, interval: str | None = None) -> StreamingQuery:
        purchases = _extract_purchases(log.stream(APP_TOPIC))
        notifications = purchases.unionByName(
            _extract_confirmations(log.stream(PLAY_TOPIC))
        )
        return for_each_batch(notifications, self._match, self.checkpoint, interval)

    def read(self) -> DataFrame:
        """Return one row per purchase record, including unmatched purchases."""
        return self._matches.read()

    def _match(self, batch: Batch) -> None:
        with cached(batch.rows) as batch_df, scratch_tables(
            batch_df.sparkSession
        ) as materialize_fn:
            hour_rows = collect_metadata(
                batch_df.select("hour_no").dropna().distinct(), "hours"
            )
            if not hour_rows:
                return
            with_day = batch_df.withColumn(
                "day_no", floor(col("hour_no") / _HOURS_PER_DAY)
            )
            sorted_df = with_day.hint("rebalance", "day_no").sortWithinPartitions(
                "day_no", "hour_no"
            )
            sorted_df.write.partitionBy("day_no").parquet(
                str(self._notices), mode="append"
            )
            candidates = self._notices_around(
                [row.hour_no for row in hour_rows], batch_df
            )
            order_notifications = salted_lookup_join(
                candidates, batch_df.select("order_id").distinct(), ["order_id"]
            )
            # Deduplicate because a replayed batch appends its notifications again.
            affected = order_notifications.distinct().unionByName(
                batch_df.filter("order_id IS NULL")
            )
            self._matches.upsert(
                count_confirmations(affected, materialize_fn), batch.number
            )

    def _notices_around(self, batch_hours: list[int], batch_df: DataFrame) -> DataFrame:
        # A new confirmation affects purchases up to an hour away, whose windows extend another hour.
        hours = sorted({hour + shift for hour in batch_hours for shift in range(-2, 3)})
        day_paths = (
            self._notices / f"day_no={day}"
            for day in {h // _HOURS_PER_DAY for h in hours}
        )
        existing_paths = [str(path) for path in day_paths if path.exists()]
        notifications = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
            *existing_paths
        )
        return notifications.filter(f"hour_no IN ({', '.join(map(str, hours))})")


def count_confirmations(
    notifications: DataFrame,
    materialize_fn: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Count each purchase's confirmations with a sweep line instead of a range join.

    The bounds of each purchase's time window are sorted together with its order's confirmations,
    in descending time order. The result is the difference between the running confirmation counts
    at the two bounds.
    """

    def build_point(shift_micros: int, sign: int) -> Column:
        time_micros = col("at_micros") + shift_micros
        return struct(time_micros.alias("point"), lit(sign).alias("sign"))

    window_bounds = array(
        build_point(TOLERANCE_MICROS, 1), build_point(-TOLERANCE_MICROS, -1)
    )
    points = notifications.select(
        *_PURCHASE_KEY,
        struct("order_id").alias("order"),
        inline(
            when(col("is_purchase"), window_bounds).otherwise(array(build_point(0, 0)))
        ),
    )
    sign = col("sign")
    sort_columns = ["point", "sign", "partition_no", "msg_offset"]
    aggregates = {
        "later": running_sum((sign == 0).cast("int")),
        "next": running_min(when(sign == 0, col("point"))),
    }
    sliced = slice_by_range(points, ["order"], sort_columns, materialize_fn)
    confirmation_count = F.sum(-sign * col("later"))
    first_confirmed_at = when(confirmation_count > 0, timestamp_micros(F.min("next")))
    return (
        with_running_aggregates(
            sliced, ["order"], sort_columns, aggregates, descending=True
        )
        .filter(sign != 0)
        .groupBy(*_PURCHASE_KEY)
        .agg(
            confirmation_count.alias("confirmations"),
            first_confirmed_at.alias("first_confirmed_at"),
        )
    )


def _build_notification_columns(order_id: Column, is_purchase: bool) -> list[Column]:
    return [
        col("partition_no"),
        col("msg_offset"),
        order_id.alias("order_id"),
        unix_micros("msg_time").alias("at_micros"),
        periods_since_epoch(col("msg_time"), SECONDS_PER_HOUR).alias("hour_no"),
        lit(is_purchase).alias("is_purchase"),
    ]


def _extract_purchases(records: DataFrame) -> DataFrame:
    validated = validate(records, APP_EVENTS.narrowed("platform", "event_value"))
    order_id = parse_string_fields(col("event_value"), ["order_id"])["order_id"]
    return (
        good_rows(validated, "partition_no", "msg_offset", "msg_time")
        .filter("event_name = 'purchase' AND platform = 'android'")
        .select(_build_notification_columns(order_id, is_purchase=True))
    )


def _extract_confirmations(records: DataFrame) -> DataFrame:
    parsed = parse_string_fields(
        col("msg_value").cast("string"), ["order_id", "order_state"]
    )
    return (
        evaluate_once(records, "fields", parsed)
        .filter("fields.order_state = 'purchased' AND fields.order_id IS NOT NULL")
        .select(_build_notification_columns(col("fields.order_id"), is_purchase=False))
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    # A partial result never has a higher count or an earlier first confirmation than the full one.
    return matches.groupBy(*_PURCHASE_KEY).agg(
        F.max("confirmations").alias("confirmations"),
        F.min("first_confirmed_at").alias("first_confirmed_at"),
    )


def stream_match_purchases(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally match the app purchase stream to the store confirmation stream."""
    return PurchaseMatches(spark, folder).catch_up(open_captured_log(spark, data_dir))
