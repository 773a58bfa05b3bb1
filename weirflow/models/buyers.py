"""Predict from an install's first day of activity whether it will purchase in the following week."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, count_if, log1p, when

from weirflow.frames import create_local_dataframe
from weirflow.functions.values import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    total,
)
from weirflow.operators.events import INSTALL_ID, get_events_for_installs

OBSERVED_HOURS = 24
LABEL_UNTIL_HOURS = 192
FEATURE_EVENTS = (
    "app_open",
    "sign_up",
    "view_item",
    "add_to_cart",
    "purchase",
    "subscribe",
)
FEATURES = ("log_events", "log_revenue", *(f"log_{name}" for name in FEATURE_EVENTS))


def build_first_day_examples(events: DataFrame, installs: DataFrame) -> DataFrame:
    """Build each install's `FEATURES` from its first day only, and its `label` from the following week."""
    hours = micros_between("installed_at", "event_at") / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    event_name = col("event_name")
    in_feature_window = (hours >= 0) & (hours < OBSERVED_HOURS)
    is_later_purchase = (
        (event_name == "purchase")
        & (hours >= OBSERVED_HOURS)
        & (hours < LABEL_UNTIL_HOURS)
    )
    first_day_revenue = total(
        when(in_feature_window & (col("revenue") > 0), col("revenue"))
    )
    return (
        get_events_for_installs(events, installs)
        .groupBy(INSTALL_ID, "installed_at")
        .agg(
            bool_or(is_later_purchase).alias("label"),
            log1p(count_if(in_feature_window)).alias("log_events"),
            log1p(first_day_revenue).alias("log_revenue"),
            *(
                log1p(count_if(in_feature_window & (event_name == event))).alias(
                    f"log_{event}"
                )
                for event in FEATURE_EVENTS
            ),
        )
    )


def train_buyer_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression model and save it to a new directory."""
    # One all-zero example per label acts as a prior, so training works even if the data has no buyers.
    schema = ", ".join(f"{name} double" for name in ("label", *FEATURES))
    zero_features = [0.0] * len(FEATURES)
    prior_df = create_local_dataframe(
        examples.sparkSession, [(0.0, *zero_features), (1.0, *zero_features)], schema
    )
    training_df = examples.select(col("label").cast("double"), *FEATURES).unionByName(
        prior_df
    )
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    estimator.fit(_with_feature_vector(training_df)).save(path)


def score_buyers(examples: DataFrame, path: str) -> DataFrame:
    """Add `score`, the probability of a later purchase predicted by the model saved at `path`."""
    predictions = LogisticRegressionModel.load(path).transform(
        _with_feature_vector(examples)
    )
    return predictions.select(
        *examples.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(array(*FEATURES)))
