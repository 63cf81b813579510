-- uses: quarantine_transactions, clean_transactions
SELECT txn_id, rrn, lower(payer_vpa) AS payer_vpa, lower(payee_vpa) AS payee_vpa, payer_bank, payee_bank, amount,
       txn_type, channel, status, npci_response_code, initiated_timestamp, msg_partition, msg_offset
FROM (
    SELECT * REPLACE (upper(trim(status, ' ')) AS status, upper(trim(channel, ' ')) AS channel,
                      upper(trim(txn_type, ' ')) AS txn_type)
    FROM quarantine_transactions
) ANTI JOIN clean_transactions USING (txn_id)
WHERE txn_id IS NOT NULL AND rrn IS NOT NULL AND initiated_timestamp IS NOT NULL
  AND amount BETWEEN 0.01 AND 99999.99
  AND (status = 'PENDING' OR status IN ('SUCCESS', 'FAILED') AND npci_response_code IS NOT NULL)
  AND channel IN ('APP', 'QR', 'COLLECT') AND txn_type IN ('P2P', 'P2M')
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
