SELECT * FROM (
    SELECT run_id, run_date, unnest(['txn_bronze_count', 'settlement_bronze_count']) AS metric,
           unnest([txn_bronze_count, settlement_bronze_count]) AS metric_value,
           coalesce(txn_bronze_count < 10 AND settlement_bronze_count < 10, false) AS both_low
    FROM run_history
)
WHERE metric_value < 10
