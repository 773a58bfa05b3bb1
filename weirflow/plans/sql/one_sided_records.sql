SELECT
    partition_no, msg_offset,
    min(query_name) AS read_by,
    is_good,
    is_good <> (read_by = 'good_data') AS unwritten
FROM {{ app_records }} JOIN checkpoint_offsets USING (topic, partition_no)
WHERE query_name IN ('good_data', 'bad_data') AND committed_at IS NOT NULL
    AND msg_offset >= start_offset AND msg_offset < end_offset
GROUP BY partition_no, msg_offset, is_good
HAVING count(DISTINCT query_name) = 1
