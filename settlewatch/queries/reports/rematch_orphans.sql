-- uses: reconcile_rolling, outcome_table
SELECT p.txn_id AS payment_txn_id, s.txn_id AS settlement_txn_id, p.rrn, p.amount, o.reconciliation AS new_outcome
FROM reconcile_rolling AS p
JOIN reconcile_rolling AS s ON s.settlement_rrn = p.rrn AND s.settlement_amount = p.amount
JOIN outcome_table AS o
  ON pair = concat(p.status, '/', s.settlement_status)
 AND stale = (p.initiated_timestamp < TIMESTAMPTZ '2024-01-29 12:00:00+00')
 AND timely = coalesce(p.txn_date::DATE + 1 >= s.settlement_date, false)
WHERE p.settlement_txn_id IS NULL AND s.payment_txn_id IS NULL
QUALIFY count(*) OVER (PARTITION BY p.txn_id) = 1 AND count(*) OVER (PARTITION BY s.txn_id) = 1
