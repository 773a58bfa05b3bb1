SELECT DISTINCT
    database_name, table_name,
    if(table_exists, column_name, '') AS column_name,
    if(table_exists, 'add_column', 'create_table') AS action,
    CASE WHEN table_exists THEN
        'alter table ' || table_name || ' add column ' || column_name || ' ' || declared_type
    END AS statement
FROM {{ missing_columns }}
