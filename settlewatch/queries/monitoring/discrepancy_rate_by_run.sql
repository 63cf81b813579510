-- uses: gold_snapshots
SELECT run_id, run_date, count(txn_id) AS gold_count,
       count(*) FILTER (reconciliation = 'DISCREPANCY UNSETTLED SUCCESS') AS gold_discrep_unsettled_success_count,
       count(*) FILTER (reconciliation = 'DISCREPANCY STALE PENDING') AS gold_discrep_stale_pending_count,
       count(*) FILTER (reconciliation = 'ORPHAN RECORD') AS orphan_record_count,
       (gold_discrep_unsettled_success_count + gold_discrep_stale_pending_count + orphan_record_count)
           / greatest(gold_count, 1) AS discrepancy_rate
FROM job_runs LEFT JOIN gold_snapshots ON clock = run_date AND delivery IS NULL
GROUP BY run_id, run_date
