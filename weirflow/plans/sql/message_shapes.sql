SELECT
    topic, array_to_string(list_sort(json_keys(message)), ',') AS shape,
    count(*) AS records,
    count(DISTINCT msg_key) AS senders,
    min(msg_time) AS first_seen,
    max(msg_time) AS last_seen
FROM {{ log_records }}
WHERE message IS NOT NULL
GROUP BY ALL
