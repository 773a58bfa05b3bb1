"""Log health metrics: partition load, keys, offset gaps, headers, message sizes and delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    percentile_approx,
    posexplode,
    struct,
    transform,
    when,
)

from weirflow.frames import evaluate_once
from weirflow.functions.keys import extract_message_key
from weirflow.functions.messages import parse_field_map
from weirflow.functions.values import (
    SECONDS_PER_DAY,
    as_text,
    millis_between,
    readable_time,
    total,
)
from weirflow.offsets import PARTITION_COLUMNS, POSITION_COLUMNS
from weirflow.operators.ordering import (
    SLICE,
    exact_percentile,
    rank_values,
    slice_by_sequence,
)
from weirflow.operators.validation import good_rows, validate
from weirflow.topics import APP_EVENTS

SIZE_PERMILLES = (500, 900, 990, 999)
# The relative rank error of a size quantile is at most 1 / SIZE_QUANTILE_ACCURACY.
SIZE_QUANTILE_ACCURACY = 20_000


def _weighted_mode(value: str, count: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    return min_by(value, when(col(value).isNotNull(), struct(-col(count), value)))


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Compute each partition's record, byte and key counts, top key and load vs. the topic mean."""
    mean_records = avg("records").over(Window.partitionBy("topic"))
    keyed_records = when(col("msg_key").isNotNull(), col("records")).otherwise(0)
    return (
        records.groupBy(*PARTITION_COLUMNS, "msg_key")
        .agg(
            F.count("*").alias("records"),
            total(octet_length("msg_value")).alias("bytes"),
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("records").alias("records"),
            F.sum("bytes").alias("value_bytes"),
            F.count("msg_key").alias("distinct_keys"),
            as_text(_weighted_mode("msg_key", "records")).alias("top_key"),
            F.max(keyed_records).alias("top_key_records"),
        )
        .withColumn("load_ratio", col("records") / mean_records)
    )


def find_miskeyed(records: DataFrame) -> DataFrame:
    """Return JSON object records whose key differs from the one the collector would assign."""
    message = col("msg_value").cast("string")
    parsed = evaluate_once(records, "fields", parse_field_map(message)).filter(
        "fields IS NOT NULL"
    )
    return (
        evaluate_once(
            parsed, "expected_key", extract_message_key(message, col("fields"))
        )
        .select(
            *POSITION_COLUMNS, as_text(col("msg_key")).alias("key_text"), "expected_key"
        )
        .filter(~col("key_text").eqNullSafe(col("expected_key")))
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return missing offset ranges with the timestamps of the records before and after each gap.

    Gaps are detected within each slice of a partition and then between adjacent slices.
    """

    def find_gaps(spans: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        previous_record = lag("last").over(
            Window.partitionBy(*group_keys).orderBy("first.msg_offset")
        )
        return (
            spans.withColumn("before", previous_record)
            .withColumn(
                "missing", col("first.msg_offset") - col("before.msg_offset") - 1
            )
            .filter(col("missing") > 0)
            .select(
                *PARTITION_COLUMNS,
                (col("before.msg_offset") + 1).alias("gap_start"),
                (col("first.msg_offset") - 1).alias("gap_end"),
                "missing",
                col("before.msg_time").alias("time_before"),
                col("first.msg_time").alias("time_after"),
            )
        )

    record = struct("msg_offset", "msg_time")
    sliced = slice_by_sequence(records, "msg_offset")
    record_spans = sliced.withColumns({"first": record, "last": record})
    slice_spans = sliced.groupBy(*PARTITION_COLUMNS, SLICE).agg(
        *(
            struct(
                offset_agg("msg_offset").alias("msg_offset"),
                time_agg("msg_time", "msg_offset").alias("msg_time"),
            ).alias(name)
            for name, offset_agg, time_agg in (
                ("first", F.min, min_by),
                ("last", F.max, max_by),
            )
        )
    )
    gaps_within_slices = find_gaps(record_spans, [*PARTITION_COLUMNS, SLICE])
    return gaps_within_slices.unionByName(find_gaps(slice_spans, PARTITION_COLUMNS))


def summarize_headers(records: DataFrame) -> DataFrame:
    """Compute entry, record, null and distinct counts and the mode per topic and header key."""
    headers = array_compact("headers")
    keys = transform(headers, lambda header: coalesce(header["key"], lit("")))
    is_first_in_record = array_position("keys", col("header_key")) == col("index") + 1
    return (
        records.select("topic", keys.alias("keys"), headers["value"].alias("values"))
        .select("*", posexplode("keys").alias("index", "header_key"))
        .groupBy("topic", "header_key", get("values", "index").alias("value"))
        .agg(
            F.count("*").alias("entries"), count_if(is_first_in_record).alias("records")
        )
        .groupBy("topic", "header_key")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("records").alias("records"),
            total(when(col("value").isNull(), col("entries"))).alias("null_values"),
            F.count("value").alias("distinct_values"),
            as_text(_weighted_mode("value", "entries")).alias("top_value"),
        )
    )


def size_quantiles(
    records: DataFrame, permilles: Sequence[int] = SIZE_PERMILLES
) -> DataFrame:
    """Estimate quantiles of message size in bytes per topic, using a bounded-size sketch."""
    quantiles = percentile_approx(
        octet_length("msg_value").cast("bigint"),
        [permille / 1000 for permille in permilles],
        SIZE_QUANTILE_ACCURACY,
    )
    return (
        records.filter(col("msg_value").isNotNull())
        .groupBy("topic")
        .agg(F.count("*").alias("records"), quantiles.alias("size_bytes"))
        .withColumn("permille", lit(list(permilles)))
        .select("topic", "records", inline(arrays_zip("permille", "size_bytes")))
        .select("topic", "permille", "records", "size_bytes")
    )


def compute_arrival_delays(records: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from event time to arrival in the log, per app."""
    delay = millis_between(readable_time(col("event_time")), "msg_time")
    delays = (
        good_rows(validate(records, APP_EVENTS.narrowed()), "msg_time")
        .select("bundle_id", delay.alias("delay"))
        .filter(col("delay").isNotNull())
    )

    def count_records_where(condition: Column) -> Column:
        return total(when(condition, col("occurrences")))

    return (
        rank_values(delays, ["bundle_id"], "delay")
        .groupBy("bundle_id")
        .agg(
            F.sum("occurrences").alias("records"),
            count_records_where(col("delay") < 0).alias("early"),
            count_records_where(col("delay") > SECONDS_PER_DAY * 1000).alias(
                "over_one_day"
            ),
            *(exact_percentile("delay", p).alias(f"p{p}_ms") for p in (50, 95, 99)),
        )
    )
