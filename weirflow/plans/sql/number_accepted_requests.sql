SELECT
    request_id,
    path_name AS topic,
    row_number() OVER (ORDER BY received_at, request_id) AS request_no,
    list_unique(json_keys(body))::INTEGER AS field_count
FROM {{ screened_requests }}
WHERE reason IS NULL
