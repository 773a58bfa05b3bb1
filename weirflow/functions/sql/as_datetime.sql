CASE
    WHEN regexp_full_match($1, '-?\d{1,10}')
        THEN make_timestamp(($1 ->> '$')::BIGINT * 1000000)
    WHEN regexp_full_match($1, '"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"')
        THEN try_cast($1 ->> '$' AS TIMESTAMP)
    WHEN regexp_full_match($1, '"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)"')
        THEN {{ utc(try_cast($1 ->> '$' AS TIMESTAMPTZ)) }}
END
