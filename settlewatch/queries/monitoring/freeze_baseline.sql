-- uses: baseline_limits, baseline_runs
SELECT (SELECT count(*) FROM baseline_runs) AS baseline_runs,
       m['txn_bronze_count'] AS txn_bronze_count_mean, s['txn_bronze_count'] AS txn_bronze_count_stddev,
       m['settlement_bronze_count'] AS settlement_bronze_count_mean,
       s['settlement_bronze_count'] AS settlement_bronze_count_stddev,
       m['txn_silver_count'] AS txn_silver_count_mean, s['txn_silver_count'] AS txn_silver_count_stddev,
       m['settlement_silver_count'] AS settlement_silver_count_mean,
       s['settlement_silver_count'] AS settlement_silver_count_stddev,
       m['bronze_duration'] AS bronze_duration_mean, s['bronze_duration'] AS bronze_duration_stddev,
       m['silver_duration'] AS silver_duration_mean, s['silver_duration'] AS silver_duration_stddev,
       m['gold_duration'] AS gold_duration_mean, s['gold_duration'] AS gold_duration_stddev,
       m['total_duration'] AS total_duration_mean, s['total_duration'] AS total_duration_stddev,
       t['settlement_rescued_count']::BIGINT AS settlement_rescued_count_threshold,
       t['txn_silver_reject_count']::BIGINT AS txn_silver_reject_count_threshold,
       t['txn_rejection_rate'] AS txn_rejection_rate_threshold,
       t['gold_discrep_unsettled_success_count']::BIGINT AS gold_discrep_unsettled_success_count_threshold,
       t['gold_discrep_stale_pending_count']::BIGINT AS gold_discrep_stale_pending_count_threshold,
       t['orphan_record_count']::BIGINT AS orphan_record_count_threshold,
       t['discrepancy_rate'] AS discrepancy_rate_threshold
FROM (
    SELECT map(list(metric), list(mean)) AS m, map(list(metric), list(stddev)) AS s,
           map(list(metric), list(maximum)) AS t
    FROM baseline_limits HAVING count(*) > 0
)
