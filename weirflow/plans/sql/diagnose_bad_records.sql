WITH rejected AS (
    SELECT
        *,
        [
            name FOR name IN ['appsflyer_id', 'bundle_id', 'app_id', 'event_name', 'event_time']
            IF (message ->> name) IS NULL
        ] AS lacking
    FROM {{ app_records }}
    WHERE NOT is_good
)
SELECT
    partition_no, msg_offset,
    CASE
        WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'no_value'
        WHEN message IS NULL THEN 'not_object'
        ELSE 'missing_fields'
    END AS cause,
    CASE WHEN message IS NOT NULL THEN
        array_to_string([name FOR name IN lacking IF NOT json_exists(message, name)], ',')
    END AS absent_fields,
    CASE WHEN message IS NOT NULL THEN
        array_to_string([name FOR name IN lacking IF json_exists(message, name)], ',')
    END AS null_fields
FROM rejected
