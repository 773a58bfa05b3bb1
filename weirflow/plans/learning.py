"""Model training and scoring jobs."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirflow.functions.values import utc_date
from weirflow.models import buyers, families, oddities, volume
from weirflow.operators.events import INSTALL_ID, installs
from weirflow.operators.validation import good_rows, validate
from weirflow.sources.captured import read_log, read_log_repartitioned, read_table
from weirflow.storage import materialize, new_run_folder
from weirflow.topics import APP_EVENTS, APP_TOPIC


def predict_later_buyers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date = date(2025, 1, 6),
    test_start_date: date = date(2025, 1, 22),
    end_date: date = date(2025, 1, 31),
) -> DataFrame:
    """Predict from an install's first-day activity whether it will purchase in the following week.

    The model is trained on installs before `test_start_date`, saved, and then used to score both
    the training and test sets.
    """
    events_df = read_table(spark, data_dir, "stored_events")
    install_date = utc_date(col("installed_at"))
    installs_df = installs(events_df).filter(install_date.between(start_date, end_date))
    examples_df = materialize(
        buyers.build_first_day_examples(events_df, installs_df), "buyer-examples"
    )
    examples_df = examples_df.withColumn("is_test", install_date >= test_start_date)
    model_path = output_dir or new_run_folder(spark, "buyer-model")
    buyers.train_buyer_model(examples_df.filter("NOT is_test"), model_path)
    return buyers.score_buyers(examples_df, model_path).select(
        INSTALL_ID, "is_test", "label", "score"
    )


def forecast_topic_volume(
    spark: SparkSession,
    data_dir: str,
    training_start: datetime = datetime(2025, 2, 3, tzinfo=timezone.utc),
    training_weeks: int = 3,
) -> DataFrame:
    """Forecast each topic's hourly volume a week ahead, to plan partitions and cluster size."""
    return volume.forecast_next_week(
        read_log(spark, data_dir), training_start, training_weeks
    )


def cluster_message_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster app events by their populated fields, as a guide to splitting the table."""
    assignments_df, profile_df = families.cluster_messages_by_fields(
        read_log_repartitioned(spark, data_dir, APP_TOPIC)
    )
    profile_df.write.parquet(output_dir or new_run_folder(spark, "message-families"))
    return assignments_df


def score_unusual_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit per-app value frequencies on stored events and score valid log messages for anomalies."""
    model = oddities.ValueFrequencyModel.learn(
        read_table(spark, data_dir, "stored_events"),
        output_dir or new_run_folder(spark, "usual-values"),
    )
    position_columns = ["partition_no", "msg_offset"]
    table = APP_EVENTS.narrowed(*oddities.MONITORED_FIELDS)
    events_df = good_rows(
        validate(read_log(spark, data_dir, APP_TOPIC), table), *position_columns
    )
    return model.score(events_df, position_columns)
