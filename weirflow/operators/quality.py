"""Data quality checks beyond required fields: reject rates, formats, anomalies and drift."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    every,
    explode,
    inline,
    least,
    lit,
    row_number,
    struct,
    trim,
    try_divide,
    unix_date,
    when,
)

from weirflow.declarations import DeclaredTable
from weirflow.frames import create_local_dataframe
from weirflow.functions.keys import sender
from weirflow.functions.values import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    fingerprint,
    micros_between,
    readable_amount,
    readable_flag,
    readable_time,
    utc_date,
)
from weirflow.operators.validation import validate
from weirflow.storage import materialize

ALERT_LOOKBACK_DAYS = 7
ALERT_MIN_RECORDS = 5
# Alert only when the absolute increase in reject rate exceeds 1 / ALERT_RISE_DENOMINATOR.
ALERT_RISE_DENOMINATOR = 4
MAX_PENDING_DAYS = 3


@dataclass(frozen=True)
class FormatRule:
    """A named predicate that non-null values in the given columns must satisfy."""

    name: str
    columns: tuple[str, ...]
    accepts: Callable[[Column], Column]


EVENT_FORMAT_RULES = (
    FormatRule(
        "blank",
        ("appsflyer_id", "bundle_id", "app_id", "event_name"),
        lambda v: trim(v) != "",
    ),
    FormatRule(
        "time",
        ("event_time", "install_time", "attributed_touch_time"),
        lambda v: readable_time(v).isNotNull(),
    ),
    FormatRule(
        "amount",
        ("event_revenue_usd", "af_cost_value"),
        lambda v: readable_amount(v).isNotNull(),
    ),
    FormatRule(
        "flag", ("wifi", "is_retargeting"), lambda v: readable_flag(v).isNotNull()
    ),
    FormatRule("country", ("country_code",), lambda v: v.rlike(r"\A[A-Z]{2}\z")),
)


def find_format_violations(
    stored_df: DataFrame, rules: Sequence[FormatRule] = EVENT_FORMAT_RULES
) -> DataFrame:
    """Return one row per stored value that violates a format rule. Nulls are ignored."""
    checks = [
        when(
            col(column).isNotNull() & ~rule.accepts(col(column)),
            struct(
                lit(column).alias("column_name"),
                lit(rule.name).alias("rule_name"),
                col(column).alias("bad_value"),
            ),
        )
        for rule in rules
        for column in rule.columns
    ]
    return stored_df.select("row_id", inline(array(*checks))).filter(
        "column_name IS NOT NULL"
    )


def daily_reject_alerts(records_df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Compare each sender's daily reject rate with the preceding week and flag spikes."""
    lookback_window = (
        Window.partitionBy("sender")
        .orderBy(unix_date("log_date"))
        .rangeBetween(-ALERT_LOOKBACK_DAYS, -1)
    )
    daily_counts_df = (
        validate(records_df, table.narrowed())
        .groupBy(
            sender(col("msg_key")).alias("sender"),
            utc_date(col("msg_time")).alias("log_date"),
        )
        .agg(F.count("*").alias("records"), count_if(~col("is_good")).alias("bad"))
        .withColumn(
            "prior_records", coalesce(F.sum("records").over(lookback_window), lit(0))
        )
        .withColumn("prior_bad", coalesce(F.sum("bad").over(lookback_window), lit(0)))
    )
    # Compare the rates by cross-multiplying decimals to avoid rounding errors and overflow.
    count, rejected, prior_count, prior_rejected = (
        col(name).cast("decimal(16,0)")
        for name in ("records", "bad", "prior_records", "prior_bad")
    )
    is_spike = (
        rejected * prior_count - prior_rejected * count
    ) * ALERT_RISE_DENOMINATOR > count * prior_count
    return daily_counts_df.withColumn(
        "alert", (least(count, prior_count) >= ALERT_MIN_RECORDS) & is_spike
    )


def top_rejected_senders(rejects_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's `top_n` paths by quarantined rows, with their share of the daily total."""
    path_counts_df = (
        rejects_df.groupBy(
            col("event_time").alias("reject_date"),
            "path",
            fingerprint("json_data_string"),
        )
        .count()
        .groupBy("reject_date", "path")
        .agg(F.sum("count").alias("rejected"), F.count("*").alias("distinct_messages"))
    )
    daily_totals_df = rejects_df.groupBy(col("event_time").alias("reject_date")).count()
    rank_window = Window.partitionBy("reject_date").orderBy(desc("rejected"), "path")
    return (
        path_counts_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(daily_totals_df, "reject_date")
        .withColumn("day_share", col("rejected") / col("count"))
        .select(
            "reject_date", "place", "path", "rejected", "distinct_messages", "day_share"
        )
    )


def find_order_anomalies(changes_df: DataFrame, now: Column) -> DataFrame:
    """Find anomalies in app store order histories, returning one row per order and `finding`.

    `changes_df` holds the valid state changes with their msg_time. An order is stuck if it has only
    ever been pending and has no notification in the `MAX_PENDING_DAYS` before `now`.
    """
    state = col("order_state")
    orders_df = changes_df.groupBy("order_id").agg(
        F.count("*").alias("notices"),
        F.max("msg_time").alias("last_notice_at"),
        F.min(when(state == "purchased", col("changed_at"))).alias("purchased_at"),
        F.min(when(state == "refunded", col("changed_at"))).alias("refunded_at"),
        every(state == "pending").alias("only_pending"),
        (F.min("bundle_id") != F.max("bundle_id")).alias("several_apps"),
    )
    purchased_at = col("purchased_at")
    refunded_at = col("refunded_at")
    max_pending_micros = MAX_PENDING_DAYS * SECONDS_PER_DAY * MICROS_PER_SECOND
    is_overdue = micros_between("last_notice_at", now) > max_pending_micros
    findings = array(
        when(
            refunded_at.isNotNull() & purchased_at.isNull(), "refund_without_purchase"
        ),
        when(refunded_at < purchased_at, "refund_before_purchase"),
        when(col("only_pending") & is_overdue, "stuck_pending"),
        when(col("several_apps"), "several_apps"),
    )
    return orders_df.withColumn("findings", array_compact(findings)).select(
        "order_id", explode("findings").alias("finding"), "notices", "last_notice_at"
    )


def compute_distribution_drift(
    current_df: DataFrame, baseline_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure the drift in each column's value distribution between two DataFrames.

    `distance` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    combined_df = current_df.select(*columns, lit(True).alias("is_new")).unionByName(
        baseline_df.select(*columns, lit(False).alias("is_new"))
    )
    value_counts_df = materialize(
        combined_df.unpivot("is_new", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count_if("is_new").alias("new"), count_if(~col("is_new")).alias("old")),
        "value-counts",
    )
    totals_df = value_counts_df.groupBy("column_name").agg(
        F.sum("new").alias("all_new"), F.sum("old").alias("all_old")
    )
    frequency_diff = F.abs(try_divide("new", "all_new") - try_divide("old", "all_old"))
    drift_df = (
        value_counts_df.join(broadcast(totals_df), "column_name")
        .groupBy("column_name")
        .agg(
            (F.sum(frequency_diff) / 2).alias("distance"),
            count_if(col("old") == 0).alias("new_values"),
            count_if(col("new") == 0).alias("gone_values"),
        )
    )
    columns_df = create_local_dataframe(
        current_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return columns_df.join(drift_df, "column_name", "left").fillna(
        0, ["new_values", "gone_values"]
    )
