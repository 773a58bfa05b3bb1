WITH seen AS (
    SELECT appsflyer_id, event_name, event_time, customer_user_id FROM stored_events
    UNION ALL
    SELECT appsflyer_id, event_name, event_time, message ->> 'customer_user_id'
    FROM {{ app_records }} WHERE is_good
)
SELECT
    appsflyer_id,
    min(event_at) AS first_event_at,
    max(event_at) AS last_event_at,
    first(event_name ORDER BY event_at DESC, event_name DESC) AS last_event_name,
    first(customer_user_id ORDER BY event_at DESC, customer_user_id DESC)
        FILTER (customer_user_id <> '') AS customer_user_id
FROM (SELECT *, {{ readable_time(event_time) }} AS event_at FROM seen)
WHERE appsflyer_id <> '' AND event_at IS NOT NULL
GROUP BY appsflyer_id
