SELECT
    row_id,
    event_at::DATE AS event_date,
    event_at,
    {{ readable_time(install_time) }} AS install_at,
    bundle_id,
    event_name,
    {{ readable_amount(event_revenue_usd) }} AS revenue_usd,
    CASE wifi WHEN 'true' THEN true WHEN 'false' THEN false END AS wifi,
    CASE is_retargeting WHEN 'true' THEN true WHEN 'false' THEN false END AS is_retargeting
FROM (SELECT *, {{ readable_time(event_time) }} AS event_at FROM stored_events)
WHERE event_at IS NOT NULL
