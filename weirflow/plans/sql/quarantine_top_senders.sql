SELECT
    event_time AS reject_date,
    row_number() OVER (PARTITION BY event_time ORDER BY count(*) DESC, path)::INTEGER AS place,
    path,
    count(*) AS rejected,
    count(DISTINCT json_data_string) AS distinct_messages,
    count(*) / sum(count(*)) OVER (PARTITION BY event_time) AS day_share
FROM stored_rejects
GROUP BY event_time, path
QUALIFY place <= 5
