SELECT
    partition_no, msg_offset, decode(msg_key) AS key_text,
    appsflyer_id, bundle_id, app_id, event_name, event_time,
    message ->> 'wifi' AS wifi,
    message ->> 'event_value' AS event_value,
    message ->> 'custom_data' AS custom_data,
    appsflyer_id || bundle_id || app_id || event_name || event_time AS required_fields
FROM {{ app_records }}
