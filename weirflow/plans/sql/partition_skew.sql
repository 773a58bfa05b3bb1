WITH by_key AS (
    SELECT topic, partition_no, msg_key, count(*) AS sent, sum(octet_length(msg_value)) AS bytes
    FROM topic_log
    GROUP BY ALL
),
by_partition AS (
    SELECT
        topic, partition_no,
        sum(sent)::BIGINT AS records,
        coalesce(sum(bytes), 0)::BIGINT AS value_bytes,
        count(msg_key) AS distinct_keys,
        decode(any_value(msg_key ORDER BY sent DESC, msg_key)) AS top_key,
        coalesce(max(sent) FILTER (msg_key IS NOT NULL), 0) AS top_key_records
    FROM by_key
    GROUP BY ALL
)
SELECT *, records / avg(records) OVER (PARTITION BY topic) AS load_ratio FROM by_partition
