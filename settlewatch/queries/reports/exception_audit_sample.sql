-- uses: reconcile_rolling
SELECT txn_id, reconciliation,
       (row_number() OVER (PARTITION BY reconciliation ORDER BY sha256(txn_id), txn_id))::INT AS sample_rank,
       count(*) OVER (PARTITION BY reconciliation) AS population, amount, settlement_amount
FROM reconcile_rolling
WHERE flag = 1
QUALIFY sample_rank <= 100
