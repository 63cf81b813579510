-- What each of four runs records of itself and finds unusual, apart from its durations.
-- uses: appended_rows, gold_states, warehouse_states, ingest_settlement_files, baseline_limits
WITH discrepancies AS (
    FROM gold_states
    WHERE state LIKE 'run%'
      AND reconciliation IN ('DISCREPANCY UNSETTLED SUCCESS', 'DISCREPANCY STALE PENDING', 'ORPHAN RECORD')
), counted(runs, kind) AS (
    SELECT run_no, table_name FROM appended_rows
    UNION ALL SELECT run_no, 'rescued' FROM appended_rows
              JOIN ingest_settlement_files ON container = file_name AND "position" = line_no
              WHERE table_name = 'settlements_bronze' AND rescued_columns IS NOT NULL
    UNION ALL SELECT runs, 'gold' FROM gold_states WHERE state LIKE 'run%'
    UNION ALL SELECT runs, 'discrepant' FROM discrepancies
    UNION ALL SELECT runs, reconciliation FROM (
        SELECT runs, reconciliation, message_rank, line_rank FROM discrepancies
        EXCEPT SELECT runs + 1, reconciliation, message_rank, line_rank FROM discrepancies)
), metrics AS (
    SELECT state AS run_id, timezone('UTC', today + INTERVAL 12 HOURS) AS run_date,
           count(*) FILTER (kind = 'transactions_bronze') AS txn_bronze_count,
           count(*) FILTER (kind = 'settlements_bronze') AS settlement_bronze_count,
           count(*) FILTER (kind = 'rescued') AS settlement_rescued_count,
           count(*) FILTER (kind = 'transactions_silver') AS txn_silver_count,
           count(*) FILTER (kind = 'transactions_quarantine') AS txn_silver_reject_count,
           count(*) FILTER (kind = 'settlements_silver') AS settlement_silver_count,
           txn_silver_reject_count / greatest(txn_bronze_count, 1) AS txn_rejection_rate,
           count(*) FILTER (kind = 'gold') AS gold_count,
           count(*) FILTER (kind = 'DISCREPANCY UNSETTLED SUCCESS') AS gold_discrep_unsettled_success_count,
           count(*) FILTER (kind = 'DISCREPANCY STALE PENDING') AS gold_discrep_stale_pending_count,
           count(*) FILTER (kind = 'ORPHAN RECORD') AS orphan_record_count,
           (count(*) FILTER (kind = 'discrepant')) / greatest(gold_count, 1) AS discrepancy_rate
    FROM warehouse_states LEFT JOIN counted USING (runs)
    WHERE state LIKE 'run%'
    GROUP BY state, today
), unusual AS (
    SELECT run_id, string_agg(metric, ',' ORDER BY metric) AS names
    FROM (UNPIVOT (SELECT run_id, COLUMNS(* EXCLUDE (run_id, run_date))::DOUBLE FROM metrics)
          ON COLUMNS(* EXCLUDE run_id) INTO NAME metric VALUE metric_value)
    JOIN baseline_limits USING (metric)
    WHERE abs((metric_value - mean) / nullif(stddev, 0)) > 1.8 OR metric_value >= maximum
       OR metric LIKE '%bronze_count' AND metric_value < 10
    GROUP BY run_id
)
SELECT metrics.*, coalesce(names, '') AS anomalous_metrics FROM metrics LEFT JOIN unusual USING (run_id)
