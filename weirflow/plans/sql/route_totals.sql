SELECT
    msg_time::DATE AS log_date,
    count(*) AS records,
    count(*) FILTER (is_good) AS good,
    count(*) FILTER (NOT is_good) AS bad,
    bad / records AS bad_share
FROM {{ app_records }}
GROUP BY log_date
