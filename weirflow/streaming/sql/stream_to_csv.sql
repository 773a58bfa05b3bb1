SELECT
    partition_no, msg_offset, appsflyer_id, bundle_id, app_id, event_name, event_time,
    message ->> 'campaign' AS campaign,
    message ->> 'city' AS city,
    message ->> 'event_value' AS event_value,
    message ->> 'custom_data' AS custom_data
FROM {{ app_records }}
WHERE is_good
