-- uses: rows_by_run
WITH valid AS (
    SELECT * FROM rows_by_run WHERE verdict = 'valid'
), turns AS (
    SELECT *, unnest(['transactions', 'settlements']) AS source,
           unnest([INTERVAL 20 MINUTES, INTERVAL 24 HOURS]) AS delay
    FROM job_runs
), watermarks AS (
    SELECT run_id, source,
           date_trunc('millisecond', max(max(event_time)) OVER (
               PARTITION BY source ORDER BY run_date, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) - delay AS watermark
    FROM turns LEFT JOIN valid USING (run_id, source)
    GROUP BY run_id, run_date, source, delay
)
SELECT run_id, source, watermark, count(txn_id) AS valid_rows,
       count(*) FILTER (event_time <= watermark) AS dropped_rows,
       coalesce(sum(amount) FILTER (event_time <= watermark), 0)::DECIMAL(20, 2) AS dropped_amount
FROM watermarks LEFT JOIN valid USING (run_id, source)
GROUP BY ALL
