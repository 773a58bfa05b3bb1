SELECT
    date_trunc('hour', received_at) AS hour_start,
    CASE WHEN reason = 'invalid_path' THEN 'other' ELSE path_name END AS topic,
    count(*) AS requests,
    count(*) FILTER (reason IS NULL) AS published,
    sum(CASE WHEN reason IS NULL THEN list_unique(json_keys(body)) ELSE 0 END)::BIGINT
        AS total_fields
FROM {{ screened_requests }}
GROUP BY ALL
