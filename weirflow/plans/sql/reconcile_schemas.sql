WITH reconciled AS (
    SELECT database_name, table_name, column_name, ordinal, data_type, is_nullable, 'kept' AS action
    FROM catalog_columns
    UNION ALL
    SELECT
        database_name, table_name, column_name, ordinal, declared_type,
        is_nullable OR table_exists, if(table_exists, 'added', 'created')
    FROM {{ missing_columns }}
)
SELECT
    database_name, table_name, column_name,
    row_number() OVER (
        PARTITION BY database_name, table_name ORDER BY action <> 'kept', ordinal, column_name
    )::INTEGER AS column_no,
    data_type, is_nullable, action
FROM reconciled
