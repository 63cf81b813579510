-- uses: baseline_limits
WITH judged AS (
    SELECT *, (metric_value - mean) / nullif(stddev, 0) AS z,
           CASE WHEN abs(z) > 1.8 THEN 'zscore' WHEN metric_value >= maximum THEN 'threshold'
                WHEN metric LIKE '%bronze_count' AND metric_value < 10 THEN 'low_volume' END AS rule
    FROM metric_updates JOIN baseline_limits USING (metric)
    WHERE isfinite(metric_value)
)
SELECT update_seq, run_id, metric, rule, metric_value, if(rule = 'zscore', z, NULL) AS zscore,
       if(rule = 'zscore', mean, NULL) AS baseline_mean, if(rule = 'zscore', stddev, NULL) AS baseline_stddev,
       if(rule = 'threshold', maximum, NULL) AS threshold
FROM judged
WHERE rule IS NOT NULL
