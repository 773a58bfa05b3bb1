SELECT topic, partition_no, msg_offset, column_name AS field_name, text AS field_text
FROM {{ log_members }}
SEMI JOIN declared_columns USING (table_name)
ANTI JOIN (SELECT * FROM declared_columns WHERE NOT is_primary_key) USING (table_name, column_name)
WHERE text IS NOT NULL
