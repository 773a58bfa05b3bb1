WITH bought AS (
    SELECT
        coalesce(media_source, '') AS media_source,
        coalesce(campaign, '') AS campaign,
        CASE WHEN af_cost_currency = 'USD' THEN {{ readable_amount(af_cost_value) }} END AS cost,
        (
            SELECT sum(later.revenue) FROM {{ distinct_events }} AS later
            WHERE later.appsflyer_id = installed.appsflyer_id
                AND later.event_at >= installed.event_at
                AND later.event_at < installed.event_at + INTERVAL 168 HOURS
        ) AS earned
    FROM {{ installs }} AS installed
)
SELECT
    media_source, campaign,
    count(*) AS installs,
    coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost_usd,
    coalesce(sum(earned), 0)::DECIMAL(28, 6) AS revenue_usd,
    revenue_usd::DOUBLE / nullif(cost_usd, 0)::DOUBLE AS return_ratio
FROM bought
GROUP BY media_source, campaign
