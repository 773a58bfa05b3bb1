WITH written (table_name, sender, is_new) AS (
    SELECT 'appsflyers2s', bundle_id, false FROM stored_events
    UNION ALL
    SELECT 'baddatatable', path, false FROM stored_rejects
    UNION ALL
    SELECT
        if(is_good, 'appsflyers2s', 'baddatatable'),
        if(is_good, bundle_id, coalesce(decode(msg_key), '')),
        true
    FROM {{ app_records }}
)
SELECT
    table_name, sender,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after
FROM written
GROUP BY ALL
