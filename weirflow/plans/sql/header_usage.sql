WITH listed AS (
    SELECT
        topic, partition_no, msg_offset,
        coalesce(header.key, '') AS header_key,
        header.value AS value,
        count(*) OVER (PARTITION BY topic, coalesce(header.key, ''), header.value) AS alike
    FROM (SELECT topic, partition_no, msg_offset, unnest(headers) AS header FROM topic_log)
    WHERE header IS NOT NULL
)
SELECT
    topic, header_key,
    count(*) AS entries,
    count(DISTINCT (partition_no, msg_offset)) AS records,
    count(*) FILTER (value IS NULL) AS null_values,
    count(DISTINCT value) AS distinct_values,
    decode(any_value(value ORDER BY alike DESC, value)) AS top_value
FROM listed
GROUP BY ALL
