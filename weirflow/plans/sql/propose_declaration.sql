WITH sent AS (
    SELECT *, nullif({{ json_kind(value) }}, 'null') AS kind
    FROM {{ log_members }} ANTI JOIN declared_columns USING (table_name)
),
totals AS (
    SELECT replace(topic, '-', '') AS table_name, count(message) AS objects
    FROM {{ log_records }} GROUP BY ALL
)
SELECT
    table_name, column_name,
    CASE count(kind)
        WHEN 0 THEN 'VARCHAR'
        WHEN count(*) FILTER (kind = 'boolean') THEN 'BOOLEAN'
        WHEN count({{ as_integer(value) }}) THEN 'INTEGER'
        WHEN count(try_cast(text AS BIGINT)) FILTER (kind = 'integer') THEN 'BIGINT'
        WHEN count(*) FILTER (kind IN ('integer', 'fraction')) THEN 'FLOAT'
        WHEN count({{ as_date(value) }}) THEN 'DATE'
        WHEN count({{ as_datetime(value) }}) FILTER (kind = 'string') THEN 'DATETIME'
        WHEN count(*) FILTER (kind IN ('object', 'array')) THEN 'JSON'
        ELSE 'VARCHAR'
    END AS declared_type,
    count(kind) < any_value(objects) AS is_nullable,
    count(kind) AS non_null
FROM sent JOIN totals USING (table_name)
GROUP BY table_name, column_name
