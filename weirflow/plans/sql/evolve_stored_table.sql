WITH existing AS (
    SELECT unnest(json_keys(counts)) AS column_name, unnest(counts ->> '$.*')::BIGINT AS filled,
        generate_subscripts(json_keys(counts), 1) AS place
    FROM (SELECT to_json(totals) AS counts FROM (SELECT count(COLUMNS(*)) FROM stored_events) totals)
),
declared AS (FROM declared_columns WHERE table_name = 'appsflyers2s'),
appended AS (
    SELECT column_name, count(text) AS sent
    FROM {{ log_members }}
    SEMI JOIN (FROM {{ app_records }} WHERE is_good) USING (topic, partition_no, msg_offset)
    SEMI JOIN declared USING (column_name)
    GROUP BY column_name
)
SELECT
    column_name,
    row_number() OVER (ORDER BY place NULLS LAST, ordinal, column_name)::INTEGER AS column_no,
    place IS NULL AS added,
    coalesce(filled, 0) AS old_filled,
    coalesce(sent, 0) AS new_filled
FROM existing FULL JOIN declared USING (column_name) LEFT JOIN appended USING (column_name)
QUALIFY column_name <> 'row_id'
