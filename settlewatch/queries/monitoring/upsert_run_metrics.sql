WITH known_updates AS (
    SELECT * FROM metric_updates
    WHERE metric IN (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (run_id, run_date) FROM run_history))
), latest AS (
    SELECT run_id, map(list(metric), list(if(metric LIKE '%count', try_cast(trunc(metric_value) AS BIGINT),
                                             metric_value))) AS changes
    FROM (FROM known_updates QUALIFY update_seq = max(update_seq) OVER (PARTITION BY run_id, metric))
    GROUP BY ALL
), runs AS (
    FROM run_history
    UNION ALL BY NAME
    SELECT run_id, run_date FROM known_updates ANTI JOIN run_history USING (run_id)
    QUALIFY update_seq = min(update_seq) OVER (PARTITION BY run_id)
), cells AS (
    SELECT run_id, run_date, metric, if(map_contains(changes, metric), changes[metric], stored) AS value
    FROM (SELECT run_id, run_date, COLUMNS(* EXCLUDE (run_id, run_date))::DOUBLE FROM runs)
         UNPIVOT INCLUDE NULLS (stored FOR metric IN (COLUMNS(* EXCLUDE (run_id, run_date))))
    LEFT JOIN latest USING (run_id)
)
SELECT run_id, run_date, m['txn_bronze_count']::BIGINT AS txn_bronze_count,
       m['settlement_bronze_count']::BIGINT AS settlement_bronze_count,
       m['settlement_rescued_count']::BIGINT AS settlement_rescued_count,
       m['txn_silver_count']::BIGINT AS txn_silver_count,
       m['txn_silver_reject_count']::BIGINT AS txn_silver_reject_count,
       m['settlement_silver_count']::BIGINT AS settlement_silver_count,
       m['settlement_silver_rejected_count']::BIGINT AS settlement_silver_rejected_count,
       m['txn_rejection_rate'] AS txn_rejection_rate, m['settlement_rejection_rate'] AS settlement_rejection_rate,
       m['gold_count']::BIGINT AS gold_count,
       m['gold_discrep_unsettled_success_count']::BIGINT AS gold_discrep_unsettled_success_count,
       m['gold_discrep_stale_pending_count']::BIGINT AS gold_discrep_stale_pending_count,
       m['orphan_record_count']::BIGINT AS orphan_record_count, m['discrepancy_rate'] AS discrepancy_rate,
       m['bronze_duration'] AS bronze_duration, m['silver_duration'] AS silver_duration,
       m['gold_duration'] AS gold_duration, m['total_duration'] AS total_duration
FROM (SELECT run_id, run_date, map(list(metric), list(value)) AS m FROM cells GROUP BY ALL)
