WITH notices AS (
    SELECT
        msg_time,
        max(msg_time) OVER () AS newest,
        message ->> 'order_id' AS order_id,
        message ->> 'bundle_id' AS bundle_id,
        message ->> 'order_state' AS order_state,
        {{ as_datetime(message -> 'changed_at') }} AS changed_at,
        {{ as_integer(message -> 'quantity') }} AS quantity
    FROM {{ log_records }}
    WHERE topic = 'google-play-store-transaction'
),
orders AS (
    SELECT
        order_id,
        count(*) AS notices,
        max(msg_time) AS last_notice_at,
        min(changed_at) FILTER (order_state = 'purchased') AS purchased_at,
        min(changed_at) FILTER (order_state = 'refunded') AS refunded_at,
        bool_and(order_state = 'pending' AND msg_time < newest - INTERVAL 3 DAY) AS is_stuck,
        count(DISTINCT bundle_id) AS apps
    FROM notices
    WHERE (order_id || bundle_id || order_state || changed_at || quantity) IS NOT NULL
    GROUP BY order_id
),
findings AS (
    SELECT
        order_id,
        unnest([
            if(refunded_at IS NOT NULL AND purchased_at IS NULL, 'refund_without_purchase', NULL),
            if(refunded_at < purchased_at, 'refund_before_purchase', NULL),
            if(is_stuck, 'stuck_pending', NULL),
            if(apps > 1, 'several_apps', NULL)
        ]) AS finding,
        notices,
        last_notice_at
    FROM orders
)
SELECT * FROM findings WHERE finding IS NOT NULL
