SELECT
    topic, decode(msg_key) AS sender,
    msg_time AS silent_from,
    lead(msg_time) OVER (PARTITION BY topic, msg_key ORDER BY msg_time) AS silent_until
FROM (SELECT DISTINCT topic, msg_key, msg_time FROM {{ log_records }} WHERE msg_key IS NOT NULL)
QUALIFY coalesce(silent_until, (SELECT max(msg_time) FROM {{ log_records }}))
    > silent_from + INTERVAL 12 HOURS
