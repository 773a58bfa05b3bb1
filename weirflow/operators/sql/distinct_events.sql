-- The first stored row of each event that names an install and has a readable time.
SELECT
    *,
    {{ readable_time(event_time) }} AS event_at,
    {{ readable_amount(event_revenue_usd) }} AS revenue
FROM stored_events
WHERE appsflyer_id <> '' AND event_at IS NOT NULL
QUALIFY row_id = min(row_id) OVER (
    PARTITION BY appsflyer_id, bundle_id, app_id, event_name, event_time
)
