-- The log with each message read as an object.
SELECT * REPLACE ({{ utc(msg_time) }} AS msg_time), {{ message_object(decode(msg_value)) }} AS message
FROM topic_log
