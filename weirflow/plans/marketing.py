"""Analytics reports on the loaded data, for product and user acquisition teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirflow.operators import linking, marketing
from weirflow.sources.captured import read_log, read_table
from weirflow.topics import PLAY_TOPIC


def daily_app_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events, active installs, new installs, buyers and revenue per app and day."""
    return marketing.activity_by_app_and_day(
        read_table(spark, data_dir, "stored_events")
    )


def campaign_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's install cost with the first-week revenue from those installs."""
    return marketing.return_by_campaign(read_table(spark, data_dir, "stored_events"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retention rate and cumulative revenue of each daily install cohort."""
    return marketing.retention_by_cohort(read_table(spark, data_dir, "stored_events"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installs per app at each step of the ordered funnel: view, add to cart, purchase."""
    return marketing.funnel_by_app(read_table(spark, data_dir, "stored_events"))


def multi_touch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each install's attribution credit between its media source and earlier contributors."""
    return marketing.credit_by_source(read_table(spark, data_dir, "stored_events"))


def click_to_install_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify ad sites with suspiciously short click-to-install times."""
    return marketing.click_to_install_by_site(
        read_table(spark, data_dir, "stored_events")
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster installs that are linked, directly or transitively, by a shared account or device."""
    return linking.cluster_installs(read_table(spark, data_dir, "stored_events"))


def subscription_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each store purchase token back to its subscription's original purchase."""
    return linking.trace_subscriptions(read_log(spark, data_dir, PLAY_TOPIC))
