WITH steps AS (SELECT appsflyer_id, event_name, event_at FROM {{ distinct_events }}),
installed AS (SELECT appsflyer_id, bundle_id, event_at AS reached FROM {{ installs }}),
views AS (
    SELECT appsflyer_id, min(event_at) AS reached FROM installed JOIN steps USING (appsflyer_id)
    WHERE event_name = 'view_item' AND event_at >= installed.reached GROUP BY ALL
),
carts AS (
    SELECT appsflyer_id, min(event_at) AS reached FROM views JOIN steps USING (appsflyer_id)
    WHERE event_name = 'add_to_cart' AND event_at >= views.reached GROUP BY ALL
),
purchases AS (
    SELECT appsflyer_id, min(event_at) AS reached FROM carts JOIN steps USING (appsflyer_id)
    WHERE event_name = 'purchase' AND event_at >= carts.reached GROUP BY ALL
)
SELECT
    bundle_id,
    count(*) AS installs,
    count(views.reached) AS viewed,
    count(carts.reached) AS carted,
    count(purchases.reached) AS purchased
FROM installed
LEFT JOIN views USING (appsflyer_id)
LEFT JOIN carts USING (appsflyer_id)
LEFT JOIN purchases USING (appsflyer_id)
GROUP BY bundle_id
