SELECT
    topic, partition_no, msg_offset, msg_time,
    max(msg_time) OVER earlier AS high_time,
    (epoch_us(high_time) - epoch_us(msg_time)) // 1000000 AS late_seconds
FROM {{ log_records }}
WINDOW earlier AS (
    PARTITION BY topic, partition_no ORDER BY msg_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY msg_time < high_time - INTERVAL 10 MINUTES
