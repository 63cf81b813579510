-- uses: reconcile_rolling
SELECT txn_id, reconciliation,
       CASE WHEN amount <> settlement_amount AND rrn <> settlement_rrn THEN 'both'
            WHEN amount <> settlement_amount THEN 'amount' WHEN rrn <> settlement_rrn THEN 'rrn' END AS mismatch,
       amount, settlement_amount, (settlement_amount - amount)::DECIMAL(11, 2) AS difference, rrn, settlement_rrn
FROM reconcile_rolling
WHERE mismatch IS NOT NULL
