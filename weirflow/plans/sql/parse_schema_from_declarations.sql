SELECT
    table_name, column_name,
    row_number() OVER (PARTITION BY table_name ORDER BY ordinal, column_name)::INTEGER AS field_no,
    CASE declared_type
        WHEN 'INTEGER' THEN 'int'
        WHEN 'FLOAT' THEN 'float'
        WHEN 'DATE' THEN 'date'
        WHEN 'DATETIME' THEN 'timestamp'
        WHEN 'BOOLEAN' THEN 'boolean'
        ELSE 'string'
    END AS field_type,
    NOT is_nullable AS required
FROM declared_columns
WHERE NOT is_primary_key
