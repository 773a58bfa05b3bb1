WITH windowed AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTES, msg_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        partition_no, is_good
    FROM {{ app_records }}
)
SELECT
    window_start, partition_no,
    count(*) AS records,
    count(*) FILTER (NOT is_good) AS bad,
    bad / records AS bad_share
FROM windowed
GROUP BY window_start, partition_no
