-- uses: metric_values, baseline_limits, freeze_baseline
WITH scores AS (
    SELECT run_id, map(list(metric), list((metric_value - mean) / nullif(stddev, 0))) AS z
    FROM metric_values JOIN baseline_limits USING (metric)
    GROUP BY ALL
)
SELECT run_history.*, freeze_baseline.* EXCLUDE (baseline_runs),
       z['txn_bronze_count'] AS txn_bronze_count_zscore,
       z['settlement_bronze_count'] AS settlement_bronze_count_zscore,
       z['txn_silver_count'] AS txn_silver_count_zscore,
       z['settlement_silver_count'] AS settlement_silver_count_zscore,
       z['bronze_duration'] AS bronze_duration_zscore, z['silver_duration'] AS silver_duration_zscore,
       z['gold_duration'] AS gold_duration_zscore, z['total_duration'] AS total_duration_zscore
FROM run_history JOIN scores USING (run_id), freeze_baseline
