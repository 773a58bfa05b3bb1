WITH purchases AS (
    SELECT
        partition_no, msg_offset, msg_time,
        {{ message_object(message ->> 'event_value') }} ->> 'order_id' AS order_id
    FROM {{ app_records }}
    WHERE is_good AND event_name = 'purchase' AND (message ->> 'platform') = 'android'
),
confirmed AS (
    SELECT message ->> 'order_id' AS confirmed_id, msg_time AS confirmed_at
    FROM {{ log_records }}
    WHERE topic = 'google-play-store-transaction' AND (message ->> 'order_state') = 'purchased'
)
SELECT
    partition_no, msg_offset, order_id,
    count(confirmed_at) AS confirmations,
    min(confirmed_at) AS first_confirmed_at
FROM purchases LEFT JOIN confirmed
    ON confirmed_id = order_id
    AND confirmed_at BETWEEN msg_time - INTERVAL 1 HOUR AND msg_time + INTERVAL 1 HOUR
GROUP BY ALL
