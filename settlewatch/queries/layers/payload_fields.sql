-- One row per message and top-level field of a well-formed payload, with the field's last value.
-- uses: ingest_payment_messages
SELECT msg_partition, msg_offset, msg_timestamp, field.key AS field_name, field.value ->> '$' AS field_text
FROM (SELECT * FROM ingest_payment_messages WHERE try(json_type(msg_value)) = 'OBJECT'),
     json_each(msg_value) AS field
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, field.key ORDER BY field.id DESC) = 1
