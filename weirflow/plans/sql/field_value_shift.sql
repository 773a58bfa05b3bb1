WITH compared AS (
    SELECT unnest(
        ['event_name', 'platform', 'country_code', 'media_source', 'app_version', 'sdk_version']
    ) AS column_name
),
sides AS (
    SELECT
        false AS is_new, event_name, platform, country_code, media_source, app_version, sdk_version
    FROM stored_events
    UNION ALL
    SELECT
        true, event_name, message ->> 'platform', message ->> 'country_code',
        message ->> 'media_source', message ->> 'app_version', message ->> 'sdk_version'
    FROM {{ app_records }} WHERE is_good
),
by_value AS (
    SELECT column_name, count(*) FILTER (is_new) AS logged, count(*) FILTER (NOT is_new) AS kept
    FROM sides UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_new)))
    GROUP BY column_name, value
),
shares AS (
    SELECT
        *,
        logged / nullif(sum(logged) OVER (PARTITION BY column_name), 0)
            - kept / nullif(sum(kept) OVER (PARTITION BY column_name), 0) AS difference
    FROM by_value
)
SELECT
    column_name,
    sum(abs(difference)) / 2 AS distance,
    count(*) FILTER (kept = 0) AS new_values,
    count(*) FILTER (logged = 0) AS gone_values
FROM compared LEFT JOIN shares USING (column_name)
GROUP BY column_name
