WITH reports AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, query_name, batch_id) = 1 AS counted FROM batch_progress
)
SELECT run_id, query_name, count(*) FILTER (counted) AS batch_count,
       count(*) FILTER (NOT counted) AS replayed_reports,
       coalesce(sum(sources[1].num_input_rows) FILTER (counted), 0)::BIGINT AS input_rows,
       (sum(num_output_rows) FILTER (counted AND num_output_rows >= 0))::BIGINT AS output_rows,
       count(*) FILTER (counted AND coalesce(num_output_rows, -1) < 0) AS unreported_batches
FROM reports
GROUP BY ALL
