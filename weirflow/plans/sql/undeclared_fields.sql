WITH fields AS (SELECT table_name, column_name FROM declared_columns WHERE NOT is_primary_key),
dropped AS (
    SELECT
        topic, table_name, column_name AS field_name,
        count(*) AS records, count(text) AS non_null,
        min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM {{ log_members }} ANTI JOIN fields USING (table_name, column_name)
    WHERE table_name IN (SELECT table_name FROM declared_columns)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (table_name),
    (
        SELECT min(column_name) FROM fields
        WHERE fields.table_name = dropped.table_name
            AND {{ ascii_lower(column_name) }} = {{ ascii_lower(field_name) }}
    ) AS case_twin
FROM dropped
