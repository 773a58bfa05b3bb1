-- Each post once, with the reason if it is refused.
SELECT
    request_id, {{ utc(received_at) }} AS received_at, path_name, body,
    CASE
        WHEN path_name NOT IN (
            'appsflyer-s2s', 'google-play-store-transaction', 'apple-store-transaction'
        ) THEN 'invalid_path'
        WHEN body IS NULL OR body = '' THEN 'no_body'
        WHEN NOT {{ is_strict_json(body) }} THEN 'malformed'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
    END AS reason
FROM (SELECT DISTINCT * FROM collector_requests)
