-- uses: run_anomalies, checked_metrics
SELECT run_id, run_date, arg_min(layer, depth) AS origin_layer,
       string_agg(metric, ',' ORDER BY metric) FILTER (at_origin) AS origin_metrics,
       count(*) FILTER (NOT at_origin) AS downstream_findings
FROM (
    SELECT *, depth = min(depth) OVER (PARTITION BY run_id) AS at_origin
    FROM run_anomalies JOIN checked_metrics USING (metric)
)
GROUP BY ALL
