WITH purchases AS (
    SELECT row_id, {{ message_object(event_value) }} AS message
    FROM stored_events WHERE event_name = 'purchase'
),
listed AS (
    SELECT
        row_id, message ->> 'order_id' AS order_id,
        unnest(message -> '$.lines[*]')::VARCHAR AS element,
        generate_subscripts(message -> '$.lines[*]', 1)::INTEGER AS line_no
    FROM purchases WHERE json_type(message -> 'lines') = 'ARRAY'
)
SELECT
    row_id, line_no, order_id,
    line ->> 'sku' AS sku,
    {{ as_integer(line -> 'units') }} AS units,
    {{ as_float(line -> 'price') }} AS price
FROM (SELECT *, {{ message_object(element) }} AS line FROM listed)
