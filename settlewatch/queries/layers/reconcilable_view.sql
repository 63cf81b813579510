-- uses: clean_transactions
SELECT txn_id, rrn, payer_vpa, payee_vpa, payer_bank, payee_bank, amount, txn_type, channel, status,
       npci_response_code, initiated_timestamp, late_flag, txn_date, txn_hour
FROM clean_transactions
WHERE status <> 'FAILED'
