SELECT
    partition_no, msg_offset,
    if(is_good, 'appsflyers2s', 'baddatatable') AS table_name,
    CASE WHEN is_good THEN event_name END AS event_name
FROM (SELECT *, if(is_good, 'good_data', 'bad_data') AS query_name FROM {{ app_records }})
LEFT JOIN (
    SELECT query_name, topic, partition_no, max(end_offset) AS next_offset
    FROM checkpoint_offsets WHERE committed_at IS NOT NULL GROUP BY ALL
) USING (query_name, topic, partition_no)
WHERE next_offset IS NULL OR msg_offset >= next_offset
