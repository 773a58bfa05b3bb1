WITH checked AS (
    SELECT
        row_id, column_name,
        CASE
            WHEN column_name LIKE '%time' THEN 'time'
            WHEN column_name IN ('event_revenue_usd', 'af_cost_value') THEN 'amount'
            WHEN column_name IN ('wifi', 'is_retargeting') THEN 'flag'
            WHEN column_name = 'country_code' THEN 'country'
            ELSE 'blank'
        END AS rule_name,
        bad_value
    FROM stored_events UNPIVOT (bad_value FOR column_name IN (
        appsflyer_id, bundle_id, app_id, event_name, event_time, install_time,
        attributed_touch_time, event_revenue_usd, af_cost_value, wifi, is_retargeting, country_code
    ))
)
SELECT * FROM checked
WHERE CASE rule_name
    WHEN 'blank' THEN regexp_full_match(bad_value, ' *')
    WHEN 'time' THEN {{ readable_time(bad_value) }} IS NULL
    WHEN 'amount' THEN {{ readable_amount(bad_value) }} IS NULL
    WHEN 'flag' THEN bad_value NOT IN ('true', 'false')
    WHEN 'country' THEN NOT regexp_full_match(bad_value, '[A-Z]{2}')
END
