WITH days AS (
    SELECT
        coalesce(decode(msg_key), '') AS sender, msg_time::DATE AS log_date,
        count(*) AS records, count(*) FILTER (NOT is_good) AS bad
    FROM {{ app_records }}
    GROUP BY ALL
)
SELECT
    *,
    coalesce(sum(records) OVER week_before, 0)::BIGINT AS prior_records,
    coalesce(sum(bad) OVER week_before, 0)::BIGINT AS prior_bad,
    records >= 5 AND prior_records >= 5
        AND 4 * (bad * prior_records - prior_bad * records) > records * prior_records AS alert
FROM days
WINDOW week_before AS (
    PARTITION BY sender ORDER BY log_date
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
