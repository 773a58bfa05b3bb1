WITH positions AS (
    SELECT
        query_name, topic, partition_no,
        max(end_offset) FILTER (committed_at IS NOT NULL) AS next_offset
    FROM checkpoint_offsets
    GROUP BY ALL
),
waiting AS (
    SELECT query_name, topic, partition_no, msg_time, octet_length(msg_value) AS bytes
    FROM positions JOIN topic_log USING (topic, partition_no)
    WHERE next_offset IS NULL OR msg_offset >= next_offset
)
SELECT
    query_name, topic, partition_no, next_offset,
    count(msg_time) AS lag_records,
    coalesce(sum(bytes), 0)::BIGINT AS lag_bytes,
    {{ utc(min(msg_time)) }} AS oldest_waiting
FROM positions LEFT JOIN waiting USING (query_name, topic, partition_no)
GROUP BY ALL
