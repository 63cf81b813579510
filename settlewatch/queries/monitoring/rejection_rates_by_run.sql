-- uses: rows_by_run
SELECT run_id, run_date,
       count(*) FILTER (source = 'transactions') AS txn_bronze_count,
       count(*) FILTER (source = 'transactions' AND verdict = 'quarantined') AS txn_silver_reject_count,
       txn_silver_reject_count / greatest(txn_bronze_count, 1) AS txn_rejection_rate,
       count(*) FILTER (source = 'settlements') AS settlement_bronze_count,
       count(*) FILTER (source = 'settlements' AND verdict = 'quarantined') AS settlement_silver_rejected_count,
       settlement_silver_rejected_count / greatest(settlement_bronze_count, 1) AS settlement_rejection_rate
FROM job_runs LEFT JOIN rows_by_run USING (run_id)
GROUP BY run_id, run_date
