WITH logged AS (
    SELECT appsflyer_id, bundle_id, app_id, event_name, event_time, count(*) AS in_log
    FROM {{ app_records }} WHERE is_good GROUP BY ALL
),
kept AS (
    SELECT appsflyer_id, bundle_id, app_id, event_name, event_time, count(*) AS in_table
    FROM stored_events GROUP BY ALL
)
SELECT
    coalesce(strftime({{ readable_time(event_time) }}, '%Y-%m-%d'), 'unreadable') AS event_day,
    count(in_log + in_table) AS in_both,
    count(*) FILTER (in_table IS NULL) AS only_in_log,
    count(*) FILTER (in_log IS NULL) AS only_in_table,
    coalesce(sum(in_table - in_log) FILTER (in_table > in_log), 0)::BIGINT AS surplus_rows,
    coalesce(sum(in_log - in_table) FILTER (in_log > in_table), 0)::BIGINT AS missing_rows
FROM logged FULL JOIN kept USING (appsflyer_id, bundle_id, app_id, event_name, event_time)
GROUP BY event_day
