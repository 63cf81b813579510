-- uses: flow_row_counts, layer_durations, rescued_counts_by_run, reconcile_rolling
WITH runs AS (
    SELECT DISTINCT origin.update_id AS run_id FROM run_events
    WHERE event_type = 'create_update' AND run_id IS NOT NULL
), flows AS (
    SELECT run_id, map(list(flow_name), list(output_rows)) AS written FROM flow_row_counts GROUP BY ALL
), outcomes AS (
    SELECT run_id, histogram(reconciliation) AS found
    FROM rescued_counts_by_run JOIN reconcile_rolling ON ingested_time > run_start AND ingested_time < run_end
    GROUP BY ALL
)
SELECT run_id, run_date,
       coalesce(written['transactions_bronze'], 0) AS txn_bronze_count,
       coalesce(written['settlements_bronze'], 0) AS settlement_bronze_count,
       coalesce(settlement_rescued_count, 0) AS settlement_rescued_count,
       coalesce(written['transactions_silver'], 0) AS txn_silver_count,
       coalesce(written['transactions_quarantine'], 0) AS txn_silver_reject_count,
       coalesce(written['settlements_silver'], 0) AS settlement_silver_count,
       if(txn_bronze_count > 0, txn_silver_reject_count / txn_bronze_count, 0) AS txn_rejection_rate,
       coalesce(written['reconciled'], 0) AS gold_count,
       coalesce(found['DISCREPANCY UNSETTLED SUCCESS'], 0)::BIGINT AS gold_discrep_unsettled_success_count,
       coalesce(found['DISCREPANCY STALE PENDING'], 0)::BIGINT AS gold_discrep_stale_pending_count,
       coalesce(found['ORPHAN RECORD'], 0)::BIGINT AS orphan_record_count,
       if(gold_count > 0, (gold_discrep_unsettled_success_count + gold_discrep_stale_pending_count
                           + orphan_record_count) / gold_count, 0) AS discrepancy_rate,
       bronze_duration, silver_duration, gold_duration, total_duration
FROM runs
LEFT JOIN job_runs USING (run_id)
LEFT JOIN flows USING (run_id)
LEFT JOIN rescued_counts_by_run USING (run_id)
LEFT JOIN outcomes USING (run_id)
LEFT JOIN layer_durations USING (run_id)
