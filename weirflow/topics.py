"""Topics accepted by the collector and their default table declarations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from weirflow.declarations import DeclaredTable, generated_key, optional, required

# Endpoint paths that producers can POST to; each is also a topic name.
APP_TOPIC = "appsflyer-s2s"
PLAY_TOPIC = "google-play-store-transaction"
APPLE_TOPIC = "apple-store-transaction"
ALLOWED_TOPICS = (APP_TOPIC, PLAY_TOPIC, APPLE_TOPIC)
DEFAULT_PARTITIONS = 12

# Required fields that form the composite key of an app event.
EVENT_KEY_FIELDS = ("appsflyer_id", "bundle_id", "app_id", "event_name", "event_time")

# The optional text fields of an app event, in column order.
_OPTIONAL_EVENT_FIELDS = """
    af_ad_id idfv device_category store_product_page af_sub1 customer_user_id is_lat
    contributor_2_engagement_type contributor_2_af_prt gp_broadcast_referrer
    contributor_2_touch_time contributor_3_touch_type event_source af_cost_value
    contributor_1_match_type app_version contributor_3_af_prt custom_data contributor_2_touch_type
    gp_install_begin city amazon_aid device_model gp_referrer contributor_1_engagement_type
    af_cost_model af_c_id attributed_touch_time_selected_timezone selected_currency app_name
    install_time_selected_timezone postal_code wifi install_time engagement_type operator
    attributed_touch_type af_attribution_lookback campaign_type keyword_match_type af_adset_id
    device_download_time_selected_timezone contributor_2_media_source conversion_type
    contributor_2_match_type ad_personalization_enabled api_version attributed_touch_time
    revenue_in_selected_currency is_retargeting country_code gp_click_time contributor_1_af_prt
    match_type event_type dma http_referrer af_sub5 af_prt event_revenue_currency store_reinstall
    install_app_store media_source deeplink_url campaign af_keywords region
    cost_in_selected_currency event_value ip oaid event_time_selected_timezone is_receipt_validated
    contributor_1_campaign ad_user_data_enabled af_sub4 imei contributor_3_campaign
    event_revenue_usd af_sub2 original_url contributor_2_campaign android_id
    contributor_3_media_source af_adset contributor_3_engagement_type af_ad state network_account_id
    device_type idfa retargeting_conversion_type af_channel af_cost_currency
    contributor_1_media_source custom_dimension keyword_id device_download_time
    contributor_1_touch_type af_reengagement_window raw_consent_data af_siteid language
    contributor_1_touch_time event_revenue af_ad_type carrier af_sub_siteid advertising_id
    gdpr_applies os_version platform af_sub3 contributor_3_match_type selected_timezone
    contributor_3_touch_time user_agent is_primary_attribution sdk_version
""".split()

APP_EVENTS = DeclaredTable(
    "appsflyers2s",
    (
        generated_key(),
        *map(required, EVENT_KEY_FIELDS),
        *map(optional, _OPTIONAL_EVENT_FIELDS),
    ),
)

PLAY_TRANSACTIONS = DeclaredTable(
    "googleplaystoretransaction",
    (
        generated_key(),
        required("order_id"),
        required("bundle_id"),
        required("order_state"),
        required("changed_at", "DATETIME"),
        required("quantity", "INTEGER"),
        optional("product_id"),
        optional("price", "FLOAT"),
        optional("price_micros", "BIGINT"),
        optional("tax_rate", "NUMERIC"),
        optional("currency"),
        optional("is_trial", "BOOLEAN"),
        optional("expiry_date", "DATE"),
        optional("renewal_no", "INTEGER"),
        optional("purchase_token"),
        optional("linked_token"),
        optional("details", "JSON"),
        optional("topic"),
    ),
)

QUARANTINE = DeclaredTable(
    "baddatatable",
    (
        generated_key(),
        required("json_data_string"),
        required("error_reason"),
        required("path"),
        required("event_time", "DATE"),
    ),
)

DEFAULT_DECLARATIONS = {
    table.name: table for table in (APP_EVENTS, PLAY_TRANSACTIONS, QUARANTINE)
}


def topic_to_table_name(topic: str) -> str:
    """Return the target table name: the topic name with hyphens removed."""
    return topic.replace("-", "")


def get_tables_for_topics(
    topics: Iterable[str],
    declarations: Mapping[str, DeclaredTable] = DEFAULT_DECLARATIONS,
) -> dict[str, DeclaredTable]:
    """Map each topic to its declared table. Raise KeyError if a topic has none, even if allowed."""
    tables = {}
    for topic in topics:
        name = topic_to_table_name(topic)
        if name not in declarations:
            raise KeyError(
                f"Topic {topic} cannot be loaded: table {name} is not declared"
            )
        tables[topic] = declarations[name]
    return tables
