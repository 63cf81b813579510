-- uses: metric_values
WITH earlier AS (
    SELECT *, list(metric_value) OVER (
        PARTITION BY metric ORDER BY run_date, run_id ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM metric_values WHERE run_date IS NOT NULL
), judged AS (
    SELECT *, list_avg(baseline) AS mean, list_stddev_samp(baseline) AS stddev, list_max(baseline) AS maximum,
           if(dense AND list_min(baseline) < maximum, (metric_value - mean) / stddev, NULL) AS z,
           CASE WHEN abs(z) > 1.8 THEN 'zscore' WHEN NOT dense AND metric_value >= maximum THEN 'threshold'
                WHEN metric LIKE '%bronze_count' AND metric_value < 10 THEN 'low_volume' END AS rule
    FROM earlier WHERE len(baseline) = 50
)
SELECT run_id, run_date, metric, rule, metric_value, if(rule = 'zscore', z, NULL) AS zscore,
       if(rule = 'zscore', mean, NULL) AS baseline_mean, if(rule = 'zscore', stddev, NULL) AS baseline_stddev,
       if(rule = 'threshold', maximum, NULL) AS threshold
FROM judged
WHERE rule IS NOT NULL
