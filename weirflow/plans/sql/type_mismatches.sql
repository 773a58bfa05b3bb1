SELECT
    topic, column_name, {{ json_kind(value) }} AS json_kind,
    count(*) AS records,
    min(text) AS example,
    NOT is_nullable AS rejects_record
FROM {{ log_members }} JOIN declared_columns USING (table_name, column_name)
WHERE NOT is_primary_key AND text IS NOT NULL AND NOT {{ fits_declared_type(value) }}
GROUP BY ALL
