-- uses: progress_events
SELECT run_id, flow_name, count(*) AS event_count, coalesce(sum(output_rows), 0)::BIGINT AS output_rows,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM progress_events
WHERE run_id IS NOT NULL AND flow_name IS NOT NULL
GROUP BY ALL
