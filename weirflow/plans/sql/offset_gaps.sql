SELECT
    topic, partition_no,
    lag(msg_offset) OVER upwards + 1 AS gap_start,
    msg_offset - 1 AS gap_end,
    msg_offset - lag(msg_offset) OVER upwards - 1 AS missing,
    {{ utc(lag(msg_time) OVER upwards) }} AS time_before,
    {{ utc(msg_time) }} AS time_after
FROM topic_log
WINDOW upwards AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing > 0
