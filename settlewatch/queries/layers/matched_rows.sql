-- Reconcilable payments and settlements side by side, with the time at which the settlement landed.
-- uses: clean_transactions, clean_settlements
SELECT coalesce(p.txn_id, s.txn_id) AS txn_id, p.txn_id AS payment_txn_id, p.rrn, payer_vpa, payee_vpa,
       payer_bank, payee_bank, amount, txn_type, channel, status, npci_response_code, initiated_timestamp,
       msg_key, topic, msg_partition, msg_offset, msg_timestamp, timestamp_type,
       coalesce(p.ingested_time, s.ingested_time) AS ingested_time, late_flag, txn_date, txn_hour,
       s.txn_id AS settlement_txn_id, s.rrn AS settlement_rrn, settlement_amount, settlement_status,
       settlement_date, settled_timestamp, landed_at
FROM (SELECT * FROM clean_transactions WHERE status <> 'FAILED') AS p
FULL JOIN clean_settlements AS s ON p.txn_id = s.txn_id
