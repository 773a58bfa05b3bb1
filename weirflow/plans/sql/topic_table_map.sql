WITH permitted AS (
    SELECT
        unnest(['appsflyer-s2s', 'google-play-store-transaction', 'apple-store-transaction'])
            AS topic,
        true AS listed
),
counted AS (SELECT topic, count(*) AS sent FROM topic_log GROUP BY topic),
declarations AS (
    SELECT table_name AS name, count(*) FILTER (NOT is_nullable AND NOT is_primary_key) AS required
    FROM declared_columns GROUP BY table_name
)
SELECT
    topic, replace(topic, '-', '') AS table_name,
    listed IS NOT NULL AS allowed,
    name IS NOT NULL AS declared,
    coalesce(required, 0)::INTEGER AS required_columns,
    coalesce(sent, 0) AS records
FROM permitted FULL JOIN counted USING (topic)
LEFT JOIN declarations ON name = replace(topic, '-', '')
