SELECT
    row_id AS reject_row_id,
    message ->> 'appsflyer_id' AS appsflyer_id,
    message ->> 'bundle_id' AS bundle_id,
    message ->> 'app_id' AS app_id,
    message ->> 'event_name' AS event_name,
    message ->> 'event_time' AS event_time
FROM (SELECT row_id, {{ message_object(json_data_string) }} AS message FROM stored_rejects)
WHERE (appsflyer_id || bundle_id || event_name || event_time) IS NOT NULL
