SELECT
    'stored' AS origin, row_id AS old_row_id,
    appsflyer_id, bundle_id, app_id, event_name, event_time, event_source
FROM stored_events
UNION ALL
SELECT
    'inserted', NULL, appsflyer_id, bundle_id, app_id, event_name, event_time,
    first(message ->> 'event_source' ORDER BY msg_time, partition_no, msg_offset)
FROM {{ app_records }}
ANTI JOIN stored_events USING (appsflyer_id, bundle_id, app_id, event_name, event_time)
WHERE is_good
GROUP BY appsflyer_id, bundle_id, app_id, event_name, event_time
