-- One row per top-level field of each object in the log.
SELECT
    topic, partition_no, msg_offset, msg_time, replace(topic, '-', '') AS table_name,
    unnest(json_keys(message)) AS column_name,
    unnest(json_extract(message, '$.*')) AS value,
    unnest([field ->> '$' FOR field IN json_extract(message, '$.*')]) AS text
FROM {{ log_records }}
