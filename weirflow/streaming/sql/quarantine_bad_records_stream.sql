SELECT
    coalesce(decode(msg_value), '') AS json_data_string,
    'Required fields are missing' AS error_reason,
    coalesce(decode(msg_key), '') AS path,
    {{ utc(now()) }}::DATE AS event_time
FROM {{ app_records }}
WHERE NOT is_good
