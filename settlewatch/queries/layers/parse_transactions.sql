-- uses: ingest_payment_messages, payload_fields
WITH payloads AS (
    SELECT msg_partition, msg_offset, map(list(field_name), list(field_text)) AS p
    FROM payload_fields GROUP BY ALL
), texts AS (
    SELECT *, trim(p['amount'], ' ') AS amount_text, trim(p['initiated_timestamp'], ' ') AS time_text
    FROM ingest_payment_messages LEFT JOIN payloads USING (msg_partition, msg_offset)
)
SELECT p['txn_id'] AS txn_id, p['rrn'] AS rrn, p['payer_vpa'] AS payer_vpa, p['payee_vpa'] AS payee_vpa,
       p['payer_bank'] AS payer_bank, p['payee_bank'] AS payee_bank,
       CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(amount_text AS DECIMAL(10, 2)) END AS amount,
       p['txn_type'] AS txn_type, p['channel'] AS channel, p['status'] AS status,
       p['npci_response_code'] AS npci_response_code,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
            THEN timezone('UTC', try_cast(time_text AS TIMESTAMP))
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(time_text AS TIMESTAMPTZ) END AS initiated_timestamp,
       msg_key, topic, msg_partition, msg_offset, msg_timestamp, timestamp_type, ingested_time,
       if(epoch_us(msg_timestamp) - epoch_us(initiated_timestamp) > 120e6, 1, 0) AS late_flag,
       strftime(timezone('UTC', initiated_timestamp), '%Y-%m-%d') AS txn_date,
       strftime(timezone('UTC', initiated_timestamp), '%H') AS txn_hour
FROM texts
