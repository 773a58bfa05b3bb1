WITH versions AS (
    SELECT * EXCLUDE (row_id), min(row_id) AS first_row, count(*) AS alike
    FROM stored_events
    GROUP BY ALL
)
SELECT
    min(first_row) AS row_id, appsflyer_id, bundle_id, app_id, event_name, event_time,
    first(event_source ORDER BY first_row) AS event_source,
    sum(alike)::BIGINT AS copies,
    count(*) AS variants
FROM versions
GROUP BY ALL
