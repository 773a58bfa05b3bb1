SELECT
    order_id, bundle_id, order_state, changed_at, quantity, price,
    count(*) OVER (PARTITION BY order_id) AS notices
FROM {{ load_typed_transactions }}
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY changed_at DESC, partition_no DESC, msg_offset DESC
) = 1
