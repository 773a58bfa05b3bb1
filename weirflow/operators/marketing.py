"""Marketing reports on stored events: activity, retention, funnels and ad performance.

Duplicate events are counted once. The data can be heavily skewed towards one install, such as a
test device, so events are reduced before each shuffle and joined to installs with a salted join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    first,
    lit,
    nullif,
    posexplode,
    size,
    try_divide,
    when,
)

from weirflow.functions.values import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    millis_between,
    readable_amount,
    readable_time,
    total,
    utc_date,
)
from weirflow.operators.events import (
    INSTALL_ID,
    deduplicate_events,
    get_events_for_installs,
    installs,
    with_valid_event_time,
)
from weirflow.operators.joins import salted_lookup_join
from weirflow.operators.ordering import exact_percentile, rank_values

PAYBACK_DAYS = 7
MIN_CLICK_TO_INSTALL_MS = 10_000
CONTRIBUTORS = tuple(f"contributor_{n}_media_source" for n in (1, 2, 3))
# Sum credit in twelfths to avoid rounding errors: 12 is divisible by every touch count (1 to 4).
_CREDIT_PARTS = 12


def _null_to_empty(name: str) -> Column:
    return coalesce(name, lit("")).alias(name)


def _has_event_name(event_name: str) -> Column:
    return col("event_name") == event_name


def activity_by_app_and_day(events_df: DataFrame) -> DataFrame:
    """Aggregate events, active installs, new installs, buyers and revenue by app and day."""
    return (
        deduplicate_events(events_df)
        .groupBy("bundle_id", utc_date(col("event_at")).alias("event_date"), INSTALL_ID)
        .agg(
            count("*").alias("events"),
            bool_or(_has_event_name("install")).alias("is_new"),
            bool_or(_has_event_name("purchase")).alias("bought"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy("bundle_id", "event_date")
        .agg(
            F.sum("events").alias("events"),
            count("*").alias("active_installs"),
            count_if("is_new").alias("new_installs"),
            count_if("bought").alias("buyers"),
            total("revenue").cast("decimal(28,6)").alias("revenue_usd"),
        )
    )


def return_by_campaign(
    events_df: DataFrame, payback_days: int = PAYBACK_DAYS
) -> DataFrame:
    """Compare each campaign's USD install cost with its revenue within `payback_days` of install."""
    campaign_cols = ["media_source", "campaign"]
    cost = when(col("af_cost_currency") == "USD", readable_amount(col("af_cost_value")))
    installs_df = installs(
        events_df, *campaign_cols, "af_cost_value", "af_cost_currency"
    ).select(
        INSTALL_ID,
        "installed_at",
        *map(_null_to_empty, campaign_cols),
        cost.alias("cost"),
    )
    install_age_micros = micros_between("installed_at", "event_at")
    revenue_df = (
        get_events_for_installs(events_df, installs_df)
        .filter(col("revenue").isNotNull())
        .filter(
            (install_age_micros >= 0)
            & (install_age_micros < payback_days * SECONDS_PER_DAY * MICROS_PER_SECOND)
        )
        .select(*campaign_cols, "revenue")
    )
    return (
        installs_df.unionByName(revenue_df, allowMissingColumns=True)
        .groupBy(*campaign_cols)
        .agg(
            count(INSTALL_ID).alias("installs"),
            total("cost").alias("cost_usd"),
            total("revenue").alias("revenue_usd"),
        )
        .withColumn(
            "return_ratio", try_divide(col("revenue_usd").cast("double"), "cost_usd")
        )
    )


def retention_by_cohort(events_df: DataFrame) -> DataFrame:
    """Compute daily retention and cumulative revenue for each install-date cohort."""
    daily_activity_df = (
        deduplicate_events(events_df)
        .groupBy(INSTALL_ID, utc_date(col("event_at")).alias("event_date"))
        .agg(
            F.sum("revenue").alias("revenue"),
            bool_or(_has_event_name("install")).alias("installed"),
        )
    )
    # Each install now has one row per day, so its event volume cannot skew the window.
    first_install_date = F.min(when(col("installed"), col("event_date")))
    cohort_date = first_install_date.over(Window.partitionBy(INSTALL_ID))
    cumulative_window = Window.partitionBy("cohort_date").orderBy("day_no")
    return (
        daily_activity_df.withColumn("cohort_date", cohort_date)
        .withColumn("day_no", datediff("event_date", "cohort_date"))
        .filter(col("day_no") >= 0)
        .groupBy("cohort_date", "day_no")
        .agg(count("*").alias("active"), total("revenue").alias("revenue"))
        .withColumn("cohort_size", first("active").over(cumulative_window))
        .select(
            "cohort_date",
            "day_no",
            "cohort_size",
            "active",
            (col("active") / col("cohort_size")).alias("retention"),
            F.sum("revenue")
            .over(cumulative_window)
            .cast("decimal(28,6)")
            .alias("revenue_to_date"),
        )
    )


def funnel_by_app(events_df: DataFrame) -> DataFrame:
    """Count each app's installs at every step of the ordered funnel: view, add to cart, purchase.

    An install completes the funnel if and only if its first view after installing is no later than
    its last add-to-cart before the last purchase. This check needs one join instead of one per step.
    """
    valid_events_df = with_valid_event_time(events_df)
    event_at = col("event_at")
    last_purchases_df = (
        valid_events_df.filter(_has_event_name("purchase"))
        .groupBy(INSTALL_ID)
        .agg(F.max(event_at).alias("last_purchase"))
    )
    funnel_bounds_df = installs(events_df, "bundle_id").join(
        last_purchases_df, INSTALL_ID, "left"
    )
    is_view = _has_event_name("view_item")
    is_cart = _has_event_name("add_to_cart")
    mid_funnel_df = valid_events_df.filter(is_view | is_cart).select(
        INSTALL_ID, "event_name", "event_at", "row_id"
    )
    step_times_df = (
        salted_lookup_join(
            mid_funnel_df,
            funnel_bounds_df,
            [INSTALL_ID],
            counted_on=events_df.filter(is_view | is_cart),
        )
        .groupBy(INSTALL_ID, "bundle_id")
        .agg(
            F.min(when(is_view & (event_at >= col("installed_at")), event_at)).alias(
                "first_view"
            ),
            F.max(when(is_cart, event_at)).alias("last_cart"),
            F.max(when(is_cart & (event_at <= col("last_purchase")), event_at)).alias(
                "last_bought_cart"
            ),
        )
    )
    return (
        funnel_bounds_df.unionByName(step_times_df, allowMissingColumns=True)
        .groupBy("bundle_id")
        .agg(
            count("installed_at").alias("installs"),
            count("first_view").alias("viewed"),
            count_if(col("first_view") <= col("last_cart")).alias("carted"),
            count_if(col("first_view") <= col("last_bought_cart")).alias("purchased"),
        )
    )


def credit_by_source(events_df: DataFrame) -> DataFrame:
    """Compute linear attribution across each install's attributed source and earlier contributors."""
    last_touch, *assists = (
        nullif(name, lit("")) for name in ("media_source", *CONTRIBUTORS)
    )
    touches = array_compact(array(coalesce(last_touch, lit("organic")), *assists))
    return (
        installs(events_df, "media_source", *CONTRIBUTORS)
        .select(
            size(touches).alias("shared_by"),
            posexplode(touches).alias("place", "source"),
        )
        .groupBy(col("source").alias("media_source"))
        .agg(
            count_if(col("place") == 0).alias("last_touches"),
            count_if(col("place") > 0).alias("assists"),
            (F.sum(_CREDIT_PARTS / col("shared_by")) / _CREDIT_PARTS).alias("credit"),
        )
    )


def click_to_install_by_site(
    events_df: DataFrame, min_delay_ms: int = MIN_CLICK_TO_INSTALL_MS
) -> DataFrame:
    """Compute each ad site's median click-to-install time and the share below `min_delay_ms`."""
    site_cols = ["media_source", "af_siteid"]
    delay_ms = millis_between(
        readable_time(col("attributed_touch_time")), "installed_at"
    )
    delays_df = (
        installs(
            events_df, *site_cols, "attributed_touch_type", "attributed_touch_time"
        )
        .filter(col("attributed_touch_type") == "click")
        .select(*map(_null_to_empty, site_cols), delay_ms.alias("wait"))
        .filter(col("wait").isNotNull())
    )
    too_fast_count = total(when(col("wait") < min_delay_ms, col("occurrences")))
    return (
        rank_values(delays_df, site_cols, "wait")
        .groupBy(*site_cols)
        .agg(
            F.sum("occurrences").alias("installs"),
            too_fast_count.alias("too_fast"),
            (too_fast_count / F.sum("occurrences")).alias("too_fast_share"),
            exact_percentile("wait", 50).alias("median_wait_ms"),
        )
    )
