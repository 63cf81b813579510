-- uses: reconcile_rolling
SELECT txn_id, amount, settlement_amount, initiated_timestamp, settled_timestamp,
       (epoch_us(settled_timestamp) - epoch_us(initiated_timestamp)) / 1e6 AS latency_seconds, reconciliation
FROM reconcile_rolling
WHERE latency_seconds BETWEEN 0 AND 86400
