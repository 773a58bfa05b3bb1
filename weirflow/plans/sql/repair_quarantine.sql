WITH parsed AS (SELECT row_id, {{ message_object(json_data_string) }} AS posted FROM stored_rejects),
unwrapped AS (
    SELECT
        row_id,
        CASE
            WHEN json_type(posted -> 'data') = 'OBJECT' AND coalesce(
                posted ->> 'appsflyer_id', posted ->> 'bundle_id', posted ->> 'app_id',
                posted ->> 'event_name', posted ->> 'event_time'
            ) IS NULL THEN {{ message_object(posted ->> 'data') }}
            ELSE posted
        END AS message
    FROM parsed
),
renamed AS (
    SELECT
        row_id,
        {{ loosely_named_field('appsflyer_id') }} AS appsflyer_id,
        {{ loosely_named_field('bundle_id') }} AS sent_bundle_id,
        {{ loosely_named_field('app_id') }} AS app_id,
        {{ loosely_named_field('event_name') }} AS event_name,
        {{ loosely_named_field('event_time') }} AS event_time
    FROM unwrapped
),
usual AS (
    SELECT app_id, bundle_id AS usual_bundle_id FROM stored_events GROUP BY app_id, bundle_id
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY count(*) DESC, bundle_id) = 1
),
mended AS (
    SELECT *, coalesce(sent_bundle_id, usual_bundle_id) AS bundle_id
    FROM renamed LEFT JOIN usual USING (app_id)
)
SELECT
    row_id,
    (appsflyer_id || bundle_id || app_id || event_name || event_time) IS NOT NULL AS repaired,
    appsflyer_id, bundle_id, app_id, event_name, event_time
FROM mended
