"""Anomaly scoring for valid app events, based on per-app value frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, log2, struct

from weirflow.functions.values import fingerprint
from weirflow.operators.joins import salted_lookup_join
from weirflow.storage import materialize

# Fields with stable, low-cardinality values per app. Version fields are excluded
# because every release would be flagged as an anomaly.
MONITORED_FIELDS = (
    "app_id",
    "event_name",
    "event_source",
    "platform",
    "device_category",
    "country_code",
    "language",
    "selected_currency",
    "media_source",
)
# A value is anomalous if it is at least 2**ANOMALY_THRESHOLD_BITS times less likely than the
# app's most frequent value.
ANOMALY_THRESHOLD_BITS = 10.0


class ValueFrequencyModel:
    """Per-app and global value frequencies for the monitored fields.

    Per-app probabilities are smoothed towards the global distribution, more strongly for apps with
    more distinct values (Witten and Bell, 1991). A new country therefore scores low for an app used
    worldwide, a new app_id scores high, and unknown apps fall back to the global distribution.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._counts = spark.read.parquet(path)

    @classmethod
    def learn(cls, stored_events: DataFrame, path: str) -> ValueFrequencyModel:
        """Fit the model on stored events, writing the value counts to a new table at `path`."""
        counts = (
            _unpivot_monitored_fields(stored_events, [])
            .groupBy("bundle_id", "field", "value")
            .count()
        )
        counts.write.parquet(path)
        return cls(stored_events.sparkSession, path)

    def score(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each event's total surprisal in bits, most anomalous value and anomaly flag.

        Many events share the same combination of values, so each combination is scored only once.
        """
        feature_columns = ["bundle_id", *MONITORED_FIELDS]
        combination_hash = fingerprint(*feature_columns).alias("combination")
        features = materialize(
            events.select(*keys, *feature_columns, combination_hash), "watched-values"
        )
        scores = self._scores(
            features.select("combination", *feature_columns).distinct()
        )
        return salted_lookup_join(
            features.drop(*feature_columns), scores, ["combination"]
        ).drop("combination")

    def _scores(self, combinations: DataFrame) -> DataFrame:
        field_values = _unpivot_monitored_fields(
            materialize(combinations, "combinations"), ["combination"]
        )
        join_keys = ["bundle_id", "field", "value"]
        surprisals = materialize(
            self._surprises(field_values.select(*join_keys).distinct()), "surprises"
        )
        return (
            salted_lookup_join(field_values, surprisals, join_keys)
            .groupBy("combination", "bundle_id", "is_known_app")
            .agg(
                F.sum(col("bits").cast("decimal(18,6)")).cast("double").alias("score"),
                F.max(struct("bits", "field", "value")).alias("strangest"),
            )
            .withColumn("strangest_field", col("strangest.field"))
            .withColumn("strangest_value", col("strangest.value.text"))
            .withColumn("is_unusual", col("strangest.bits") >= ANOMALY_THRESHOLD_BITS)
            .drop("strangest")
        )

    def _surprises(self, field_values: DataFrame) -> DataFrame:
        counts = self._counts
        by_value = counts.groupBy("field", "value").agg(
            F.sum("count").alias("all_count")
        )
        by_field = by_value.groupBy("field").agg(
            F.sum(col("all_count") + 1).alias("all_weight"),
            F.max("all_count").alias("all_top"),
        )
        by_app = counts.groupBy("bundle_id", "field").agg(
            count("*").alias("app_values"), F.max("count").alias("app_top")
        )
        joined = salted_lookup_join(
            field_values, by_app, ["bundle_id", "field"], "left"
        )
        joined = (
            salted_lookup_join(
                joined, by_value, ["field", "value"], "left", counted_on=field_values
            )
            .join(counts, ["bundle_id", "field", "value"], "left")
            .join(broadcast(by_field), "field", "left")
            .fillna(0)
        )
        smoothing_factor = greatest("app_values", lit(1)) / (col("all_weight") + 1)
        weight = col("count") + smoothing_factor * (col("all_count") + 1)
        top_weight = col("app_top") + smoothing_factor * (col("all_top") + 1)
        return joined.select(
            *field_values.columns,
            (col("app_values") > 0).alias("is_known_app"),
            log2(top_weight / weight).alias("bits"),
        )


def _unpivot_monitored_fields(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot to one row per event and field, wrapping values in a struct for null-safe joins."""
    unpivoted = events.unpivot(
        [*keys, "bundle_id"], list(MONITORED_FIELDS), "field", "text"
    )
    return unpivoted.select(*keys, "bundle_id", "field", struct("text").alias("value"))
