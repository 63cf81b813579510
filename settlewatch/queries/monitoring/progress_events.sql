-- The log's progress events with the row counts that can be read from them.
WITH events AS (
    SELECT *, try(details ->> '$.flow_progress.metrics.num_output_rows') AS count_text
    FROM run_events WHERE event_type = 'flow_progress'
)
SELECT event_id, origin.update_id AS run_id, origin.flow_name AS flow_name, event_time,
       CASE WHEN regexp_full_match(count_text, '[+-]?\d+') THEN try_cast(count_text AS INT)::BIGINT END AS output_rows
FROM events
