WITH numbered AS (
    SELECT
        partition_no, sender, msg_offset, is_good,
        count(*) FILTER (is_good) OVER (PARTITION BY partition_no, sender ORDER BY msg_offset)
            AS good_so_far,
        count(*) FILTER (is_good) OVER (PARTITION BY partition_no, sender) AS good_in_all
    FROM (SELECT *, coalesce(decode(msg_key), '') AS sender FROM {{ app_records }})
)
SELECT
    partition_no, sender,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) AS records,
    good_so_far < good_in_all AS recovered
FROM numbered
WHERE NOT is_good
GROUP BY partition_no, sender, good_so_far, good_in_all
HAVING records >= 3
