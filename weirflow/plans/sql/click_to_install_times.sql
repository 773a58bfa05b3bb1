WITH clicks AS (
    SELECT
        coalesce(media_source, '') AS media_source,
        coalesce(af_siteid, '') AS af_siteid,
        epoch_ms(event_at) - epoch_ms({{ readable_time(attributed_touch_time) }}) AS wait
    FROM {{ installs }}
    WHERE attributed_touch_type = 'click'
)
SELECT
    media_source, af_siteid,
    count(*) AS installs,
    count(*) FILTER (wait < 10000) AS too_fast,
    too_fast / installs AS too_fast_share,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_wait_ms
FROM clicks
WHERE wait IS NOT NULL
GROUP BY media_source, af_siteid
