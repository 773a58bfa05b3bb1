WITH timed AS (
    SELECT DISTINCT
        appsflyer_id, bundle_id, app_id, event_name, {{ readable_time(event_time) }} AS event_at
    FROM {{ app_records }}
    WHERE is_good AND appsflyer_id <> '' AND event_at IS NOT NULL
),
paused AS (
    SELECT
        *,
        event_at > lag(event_at) OVER (PARTITION BY appsflyer_id ORDER BY event_at)
            + INTERVAL 30 MINUTES AS follows_pause
    FROM timed
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY appsflyer_id ORDER BY event_at)
            AS session_no
    FROM paused
)
SELECT
    appsflyer_id,
    min(event_at) AS session_start,
    max(event_at) AS session_end,
    count(*) AS events,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered
GROUP BY appsflyer_id, session_no
