SELECT
    request_id,
    CASE
        WHEN reason = 'invalid_path' THEN 'invalid_path'
        WHEN reason IS NOT NULL THEN 'invalid_body'
        WHEN path_name <> 'appsflyer-s2s' THEN 'published'
        WHEN (message ->> 'appsflyer_id') || (message ->> 'bundle_id') || (message ->> 'app_id')
            || (message ->> 'event_name') || (message ->> 'event_time') IS NOT NULL THEN 'stored'
        ELSE 'quarantined'
    END AS outcome,
    CASE WHEN outcome = 'stored' THEN message ->> 'bundle_id' END AS bundle_id,
    CASE WHEN outcome = 'stored' THEN message ->> 'event_name' END AS event_name
FROM (SELECT *, {{ message_object(body) }} AS message FROM {{ screened_requests }})
