-- uses: clean_transactions, valid_settlements
SELECT *
FROM (
    SELECT txn_id, status, amount, payee_bank, timezone('UTC', txn_date::DATE + INTERVAL 2 DAYS) AS deadline
    FROM clean_transactions WHERE status <> 'FAILED'
) AS p
WHERE deadline < TIMESTAMPTZ '2024-01-30 12:00:00+00'
  AND NOT EXISTS (
    FROM valid_settlements AS s WHERE s.txn_id = p.txn_id AND settlement_status = 'SETTLED' AND landed_at <= deadline)
