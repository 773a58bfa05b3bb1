WITH declarations AS (
    SELECT table_name AS name, count(*) FILTER (NOT is_nullable AND NOT is_primary_key) AS required
    FROM declared_columns GROUP BY table_name
),
parsed AS (
    SELECT
        topic, partition_no, msg_offset,
        count(*) AS filled, count(*) FILTER (NOT is_nullable) AS required_filled
    FROM {{ log_members }} JOIN declared_columns USING (table_name, column_name)
    WHERE NOT is_primary_key AND {{ fits_declared_type(value) }}
    GROUP BY ALL
)
SELECT
    topic, partition_no, msg_offset,
    if(coalesce(required_filled, 0) = required, name, 'baddatatable') AS table_name,
    CASE WHEN table_name = name THEN coalesce(filled, 0)::INTEGER END AS filled_columns
FROM topic_log
JOIN declarations ON name = replace(topic, '-', '')
LEFT JOIN parsed USING (topic, partition_no, msg_offset)
