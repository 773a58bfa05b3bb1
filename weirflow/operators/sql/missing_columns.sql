-- The declared columns that each database lacks, and whether it has their table at all.
SELECT
    *,
    (database_name, table_name) IN (SELECT database_name, table_name FROM catalog_columns)
        AS table_exists
FROM (
    SELECT
        database_name,
        unnest((SELECT list(DISTINCT table_name) FROM declared_columns)) AS table_name
    FROM (SELECT DISTINCT database_name FROM catalog_columns)
)
JOIN declared_columns USING (table_name)
ANTI JOIN catalog_columns USING (database_name, table_name, column_name)
