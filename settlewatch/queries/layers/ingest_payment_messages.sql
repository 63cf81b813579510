SELECT decode(msg_key) AS msg_key, decode(msg_value) AS msg_value, topic, msg_partition, msg_offset,
       msg_timestamp, timestamp_type, fetched_at AS ingested_time
FROM payment_messages
