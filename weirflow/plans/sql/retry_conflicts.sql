WITH by_event AS (
    SELECT
        column_name,
        count(DISTINCT value) AS different_values,
        bool_or(value IS NULL) AS has_null,
        arg_min(value IS NULL, row_id) AS first_is_null
    FROM (
        SELECT *, [appsflyer_id, bundle_id, app_id, event_name, event_time] AS event
        FROM stored_events
        QUALIFY count(*) OVER (PARTITION BY event) > 1
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, event))))
    GROUP BY event, column_name
)
SELECT
    column_name,
    count(*) AS events,
    count(*) FILTER (different_values > 1) AS contradicting,
    count(*) FILTER (first_is_null) AS only_in_later_copy
FROM by_event
WHERE different_values + has_null::INTEGER > 1
GROUP BY column_name
