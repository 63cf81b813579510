-- uses: gold_snapshots, reconcile_rolling
WITH changes AS (
    SELECT * FROM gold_snapshots
    WHERE delivery IS NOT NULL
    QUALIFY reconciliation IS DISTINCT FROM lag(reconciliation) OVER (PARTITION BY txn_id ORDER BY delivery)
)
SELECT txn_id, reconciliation, flag, amount, settlement_amount, first_run, changed_run
FROM reconcile_rolling
JOIN (SELECT txn_id, min(delivery) AS first_run, max(delivery) AS changed_run FROM changes GROUP BY ALL)
USING (txn_id)
