WITH earliest AS (
    SELECT * FROM {{ app_records }}
    WHERE is_good
    QUALIFY row_number() OVER (
        PARTITION BY appsflyer_id, bundle_id, app_id, event_name, event_time
        ORDER BY msg_time, partition_no, msg_offset
    ) = 1
),
added AS (
    SELECT column_name FROM declared_columns WHERE table_name = 'appsflyers2s'
    EXCEPT
    SELECT column_name FROM (DESCRIBE stored_events)
)
SELECT row_id, column_name, message ->> column_name AS recovered_value
FROM (
    SELECT row_id, message, unnest((SELECT list(column_name) FROM added)) AS column_name
    FROM stored_events
    JOIN earliest USING (appsflyer_id, bundle_id, app_id, event_name, event_time)
)
WHERE recovered_value IS NOT NULL
