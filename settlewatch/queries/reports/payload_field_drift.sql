-- uses: payload_fields, ingest_payment_messages
SELECT field_name,
       field_name IN ('txn_id', 'rrn', 'payer_vpa', 'payee_vpa', 'payer_bank', 'payee_bank', 'amount', 'txn_type',
                      'channel', 'status', 'npci_response_code', 'initiated_timestamp') AS declared,
       count(*) AS message_count, count(*) FILTER (field_text IS NULL) AS null_count,
       (SELECT count(*) FROM ingest_payment_messages WHERE try(json_type(msg_value)) = 'OBJECT') - count(*)
           AS absent_count,
       min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM payload_fields
GROUP BY field_name
