-- The records of app events with their required fields and the verdict.
SELECT
    *,
    message ->> 'appsflyer_id' AS appsflyer_id,
    message ->> 'bundle_id' AS bundle_id,
    message ->> 'app_id' AS app_id,
    message ->> 'event_name' AS event_name,
    message ->> 'event_time' AS event_time,
    (appsflyer_id || bundle_id || app_id || event_name || event_time) IS NOT NULL AS is_good
FROM {{ log_records }}
WHERE topic = 'appsflyer-s2s'
