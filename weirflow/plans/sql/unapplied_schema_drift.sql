WITH paired AS (
    SELECT
        database_name, table_name, column_name, declared_type, data_type,
        if(declared.is_nullable, 'nullable', 'required') AS declared_nullability,
        if(existing.is_nullable, 'nullable', 'required') AS found_nullability
    FROM catalog_columns AS existing
    JOIN declared_columns AS declared USING (table_name, column_name)
)
SELECT
    database_name, table_name, column_name,
    'type_differs' AS finding, declared_type AS declared_as, data_type AS found_as
FROM paired WHERE declared_type <> data_type
UNION
SELECT
    database_name, table_name, column_name,
    'nullability_differs', declared_nullability, found_nullability
FROM paired WHERE declared_nullability <> found_nullability
UNION
SELECT database_name, table_name, '', 'undeclared_table', NULL, NULL
FROM catalog_columns ANTI JOIN declared_columns USING (table_name)
UNION
SELECT database_name, table_name, column_name, 'undeclared_column', NULL, NULL
FROM catalog_columns ANTI JOIN declared_columns USING (table_name, column_name)
WHERE table_name IN (SELECT table_name FROM declared_columns)
