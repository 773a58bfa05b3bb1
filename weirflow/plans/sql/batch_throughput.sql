WITH sizes AS (
    SELECT topic, partition_no, msg_offset, octet_length(msg_value) AS bytes FROM topic_log
),
ranges AS (
    SELECT planned.*, count(msg_offset) AS covered, coalesce(sum(bytes), 0) AS covered_bytes
    FROM checkpoint_offsets AS planned
    LEFT JOIN sizes
        ON sizes.topic = planned.topic AND sizes.partition_no = planned.partition_no
        AND msg_offset >= start_offset AND msg_offset < end_offset
    GROUP BY ALL
)
SELECT
    query_name, batch_id,
    sum(covered)::BIGINT AS records,
    sum(covered_bytes)::BIGINT AS value_bytes,
    max(covered) AS largest_partition,
    CASE WHEN count(committed_at) = count(*) THEN
        floor((epoch_us(max(committed_at)) - epoch_us(min(planned_at))) / 1000)::BIGINT
    END AS duration_ms,
    CASE WHEN duration_ms > 0 THEN 1000 * records / duration_ms END AS records_per_second
FROM ranges
GROUP BY query_name, batch_id
