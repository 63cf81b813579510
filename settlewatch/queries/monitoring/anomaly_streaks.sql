-- uses: run_anomalies
WITH runs AS (
    SELECT run_id, row_number() OVER (ORDER BY run_date, run_id) AS place
    FROM run_history WHERE run_date IS NOT NULL
), found AS (
    SELECT *, place - row_number() OVER (PARTITION BY metric ORDER BY place) AS streak
    FROM run_anomalies JOIN runs USING (run_id)
)
SELECT metric, arg_min(run_id, place) AS first_run_id, arg_max(run_id, place) AS last_run_id,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date, count(*) AS run_count
FROM found
GROUP BY metric, streak
HAVING run_count >= 2
