-- uses: metric_values, run_anomalies
SELECT strftime(timezone('UTC', run_date), '%Y-%m') AS run_month, metric, count(metric_value) AS measured_runs,
       avg(metric_value) AS month_mean, max(metric_value) AS month_max, count(rule) AS finding_count,
       finding_count / nullif(measured_runs, 0) AS alert_rate
FROM metric_values LEFT JOIN (SELECT run_id, metric, rule FROM run_anomalies) USING (run_id, metric)
WHERE run_date IS NOT NULL
GROUP BY run_month, metric
