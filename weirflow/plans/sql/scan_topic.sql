SELECT
    partition_no, msg_offset, {{ utc(msg_time) }} AS msg_time, timestamp_type,
    decode(msg_key) AS key_text,
    decode(msg_value) AS value_text,
    [
        CASE WHEN header IS NOT NULL THEN {'key': header.key, 'value': decode(header.value)} END
        FOR header IN headers
    ] AS headers
FROM topic_log
WHERE topic = 'appsflyer-s2s'
