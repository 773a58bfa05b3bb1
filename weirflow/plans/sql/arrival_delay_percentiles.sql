WITH delays AS (
    SELECT bundle_id, epoch_us(msg_time) // 1000 - epoch_ms({{ readable_time(event_time) }}) AS delay
    FROM {{ app_records }}
    WHERE is_good
)
SELECT
    bundle_id,
    count(*) AS records,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 86400000) AS over_one_day,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_ms,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_ms,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_ms
FROM delays
WHERE delay IS NOT NULL
GROUP BY bundle_id
