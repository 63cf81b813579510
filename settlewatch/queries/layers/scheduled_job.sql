-- uses: collect_run_metrics, baseline_limits
WITH merged AS (
    SELECT * FROM run_history ANTI JOIN collect_run_metrics USING (run_id)
    UNION ALL BY NAME
    SELECT measured.* REPLACE (if(known.run_id IS NULL, measured.run_date, known.run_date) AS run_date)
    FROM collect_run_metrics AS measured LEFT JOIN run_history AS known ON measured.run_id = known.run_id
), latest AS (
    SELECT run_id, run_date, COLUMNS(* EXCLUDE (run_id, run_date))::DOUBLE
    FROM merged ORDER BY run_date DESC NULLS LAST, run_id DESC LIMIT 1
), judged AS (
    SELECT *, (metric_value - mean) / nullif(stddev, 0) AS z,
           CASE WHEN abs(z) > 1.8 THEN 'zscore' WHEN metric_value >= maximum THEN 'threshold'
                WHEN metric LIKE '%bronze_count' AND metric_value < 10 THEN 'low_volume' END AS rule
    FROM (UNPIVOT latest ON COLUMNS(* EXCLUDE (run_id, run_date)) INTO NAME metric VALUE metric_value)
    JOIN baseline_limits USING (metric)
    WHERE isfinite(metric_value)
)
SELECT run_id, run_date, metric, rule, metric_value, if(rule = 'zscore', z, NULL) AS zscore,
       if(rule = 'zscore', mean, NULL) AS baseline_mean, if(rule = 'zscore', stddev, NULL) AS baseline_stddev,
       if(rule = 'threshold', maximum, NULL) AS threshold, arg_min(layer, depth) OVER () AS origin_layer
FROM judged
WHERE rule IS NOT NULL
