-- uses: clean_transactions
SELECT txn_id, lag(txn_id) OVER tries AS previous_txn_id, payer_vpa, payee_vpa, amount,
       (epoch_us(initiated_timestamp) - epoch_us(lag(initiated_timestamp) OVER tries)) / 1e6 AS gap_seconds,
       rrn = lag(rrn) OVER tries AS same_rrn
FROM clean_transactions
WHERE status <> 'FAILED' AND payer_vpa <> '' AND payee_vpa <> ''
WINDOW tries AS (PARTITION BY payer_vpa, payee_vpa, amount ORDER BY initiated_timestamp, txn_id)
QUALIFY gap_seconds <= 120
