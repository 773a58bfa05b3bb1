WITH parsed AS (
    SELECT
        partition_no, msg_offset,
        message ->> 'order_id' AS order_id,
        message ->> 'bundle_id' AS bundle_id,
        message ->> 'order_state' AS order_state,
        {{ as_datetime(message -> 'changed_at') }} AS changed_at,
        {{ as_integer(message -> 'quantity') }} AS quantity,
        message ->> 'product_id' AS product_id,
        {{ as_float(message -> 'price') }} AS price,
        message ->> 'price_micros' AS price_micros,
        message ->> 'tax_rate' AS tax_rate,
        message ->> 'currency' AS currency,
        {{ as_boolean(message -> 'is_trial') }} AS is_trial,
        {{ as_date(message -> 'expiry_date') }} AS expiry_date,
        {{ as_integer(message -> 'renewal_no') }} AS renewal_no,
        message ->> 'purchase_token' AS purchase_token,
        message ->> 'linked_token' AS linked_token,
        message ->> 'details' AS details,
        message ->> 'topic' AS topic
    FROM {{ log_records }} AS records
    WHERE records.topic = 'google-play-store-transaction'
)
SELECT * FROM parsed
WHERE (order_id || bundle_id || order_state || changed_at || quantity) IS NOT NULL
