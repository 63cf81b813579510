-- The bronze rows of both feeds, each with the first run at or after its arrival.
-- uses: bronze_rows
SELECT bronze_rows.*, run_id
FROM bronze_rows
ASOF JOIN (SELECT run_date, min(run_id) AS run_id FROM job_runs GROUP BY ALL) ON arrived <= run_date
