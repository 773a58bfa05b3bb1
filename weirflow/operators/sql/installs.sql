SELECT * FROM {{ distinct_events }}
WHERE event_name = 'install'
QUALIFY row_number() OVER (PARTITION BY appsflyer_id ORDER BY event_at, row_id) = 1
