WITH fields AS (
    SELECT column_name, NOT is_nullable AS required_now
    FROM declared_columns WHERE table_name = 'appsflyers2s' AND NOT is_primary_key
),
messages AS (
    SELECT
        msg_key,
        coalesce(filled_names, []) AS filled,
        (SELECT count(*) FROM fields WHERE required_now) - coalesce(required_filled, 0) AS lacking
    FROM topic_log LEFT JOIN (
        SELECT
            topic, partition_no, msg_offset,
            list(column_name) AS filled_names, count(*) FILTER (required_now) AS required_filled
        FROM {{ log_members }} JOIN fields USING (column_name) WHERE text IS NOT NULL GROUP BY ALL
    ) USING (topic, partition_no, msg_offset)
    WHERE topic = 'appsflyer-s2s'
),
moved AS (
    SELECT column_name, count(*) AS records, count(DISTINCT msg_key) AS senders
    FROM fields JOIN messages ON lacking = required_now::INTEGER
    WHERE NOT list_contains(filled, column_name)
    GROUP BY ALL
)
SELECT
    column_name, required_now,
    coalesce(records, 0) AS records_moved,
    coalesce(senders, 0) AS senders_moved
FROM fields LEFT JOIN moved USING (column_name)
