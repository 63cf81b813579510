-- uses: run_anomalies
SELECT * FROM run_anomalies
WHERE run_id = (SELECT run_id FROM run_history ORDER BY run_date DESC NULLS LAST, run_id DESC LIMIT 1)
