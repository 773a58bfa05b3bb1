"""Hourly volume forecasts per topic, based on level, trend and seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    regr_slope,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from weirflow.functions.values import SECONDS_PER_HOUR, periods_since_epoch

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
# Pseudocount added to observed and expected counts to shrink seasonal factors towards 1.
_SMOOTHING_RECORDS = 20
# Fraction of the weekly trend that is extrapolated into the forecast.
_TREND_DAMPING = 0.5


def forecast_next_week(
    records: DataFrame, training_start: datetime, weeks: int
) -> DataFrame:
    """Train on `weeks` full weeks from `training_start` and forecast each hour of the next week.

    The forecast is a damped linear trend of the weekly means, multiplied by hour-of-day and
    day-of-week factors. The returned `actual` is the observed count and does not affect the
    forecast. The first aggregation leaves one row per topic and hour, regardless of log size.
    """
    first_hour = int(training_start.timestamp()) // SECONDS_PER_HOUR
    training_hours = weeks * HOURS_PER_WEEK
    last_hour = training_hours + HOURS_PER_WEEK - 1
    hour = col("hour")
    hours_since_start = (
        periods_since_epoch(col("msg_time"), SECONDS_PER_HOUR) - first_hour
    )
    counts = (
        records.filter(col("msg_time") >= _epoch_hour_to_timestamp(lit(first_hour)))
        .filter(
            col("msg_time") < _epoch_hour_to_timestamp(lit(first_hour + last_hour + 1))
        )
        .groupBy("topic", hours_since_start.alias("hour"))
        .count()
    )
    zero_filled_counts = (
        counts.groupBy("topic")
        .agg(
            map_from_entries(collect_list(struct("hour", "count"))).alias("counts"),
            F.min("hour").alias("first_active"),
        )
        .filter(col("first_active") < training_hours)
        .withColumn("hour", explode(sequence(lit(0), lit(last_hour).cast("bigint"))))
        .select("topic", "hour", coalesce(col("counts")[hour], lit(0)).alias("actual"))
    )

    training_volume = when(hour < training_hours, col("actual"))
    topic_window = Window.partitionBy("topic")
    slope = coalesce(
        regr_slope(training_volume, floor(hour / HOURS_PER_WEEK)).over(topic_window),
        lit(0.0),
    )
    weeks_from_midpoint = (weeks + 1) / 2
    level = greatest(
        col("mean") + _TREND_DAMPING * slope * weeks_from_midpoint, lit(0.0)
    )

    def seasonal_factor(season: Column) -> Column:
        season_window = Window.partitionBy("topic", season)
        expected = count(training_volume).over(season_window) * col("mean")
        return (F.sum(training_volume).over(season_window) + _SMOOTHING_RECORDS) / (
            expected + _SMOOTHING_RECORDS
        )

    weekday = floor(hour % HOURS_PER_WEEK / HOURS_PER_DAY)
    return (
        zero_filled_counts.withColumn("mean", avg(training_volume).over(topic_window))
        .withColumn(
            "forecast",
            level * seasonal_factor(hour % HOURS_PER_DAY) * seasonal_factor(weekday),
        )
        .filter(hour >= training_hours)
        .select(
            "topic",
            _epoch_hour_to_timestamp(hour + first_hour).alias("hour_start"),
            "actual",
            "forecast",
        )
    )


def _epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    return timestamp_seconds(epoch_hour.cast("bigint") * SECONDS_PER_HOUR)
