-- Per checked metric, the baseline's mean and deviation if it is dense, or its maximum if it is rare.
-- uses: metric_values, baseline_runs
SELECT metric, layer, depth, avg(metric_value) FILTER (dense) AS mean,
       (stddev_samp(metric_value) FILTER (dense)) * (min(metric_value) < max(metric_value))::INT AS stddev,
       max(metric_value) FILTER (NOT dense) AS maximum
FROM metric_values SEMI JOIN baseline_runs USING (run_id)
GROUP BY ALL
