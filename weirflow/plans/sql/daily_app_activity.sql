SELECT
    bundle_id, event_at::DATE AS event_date,
    count(*) AS events,
    count(DISTINCT appsflyer_id) AS active_installs,
    count(DISTINCT appsflyer_id) FILTER (event_name = 'install') AS new_installs,
    count(DISTINCT appsflyer_id) FILTER (event_name = 'purchase') AS buyers,
    coalesce(sum(revenue), 0)::DECIMAL(28, 6) AS revenue_usd
FROM {{ distinct_events }}
GROUP BY ALL
