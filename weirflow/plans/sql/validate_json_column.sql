SELECT
    row_id, event_name,
    message ->> 'sku' AS sku,
    {{ as_float(message -> 'price') }} AS price,
    {{ as_integer(message -> 'level') }} AS level,
    sku IS NOT NULL AND price IS NOT NULL AS is_valid
FROM (SELECT row_id, event_name, {{ message_object(event_value) }} AS message FROM stored_events)
