-- The fifty earliest dated runs.
SELECT * FROM run_history WHERE run_date IS NOT NULL ORDER BY run_date, run_id LIMIT 50
