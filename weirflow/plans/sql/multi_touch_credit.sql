WITH touched AS (
    SELECT [coalesce(nullif(media_source, ''), 'organic')] || [
        source FOR source
        IN [contributor_1_media_source, contributor_2_media_source, contributor_3_media_source]
        IF source <> ''
    ] AS sources
    FROM {{ installs }}
)
SELECT
    source AS media_source,
    count(*) FILTER (place = 1) AS last_touches,
    count(*) FILTER (place > 1) AS assists,
    sum(12 // len(sources)) / 12 AS credit
FROM touched, unnest(sources) WITH ORDINALITY AS touches (source, place)
GROUP BY source
