SELECT
    column_name,
    (SELECT count(message) FROM {{ app_records }}) - count(msg_offset) AS absent,
    count(msg_offset) FILTER (text IS NULL) AS json_null,
    count(*) FILTER (text = '') AS empty,
    count(*) FILTER (text <> '') AS filled,
    count(DISTINCT nullif(text, '')) AS distinct_values
FROM declared_columns
LEFT JOIN (FROM {{ log_members }} WHERE topic = 'appsflyer-s2s') USING (table_name, column_name)
WHERE table_name = 'appsflyers2s' AND NOT is_primary_key
GROUP BY column_name
