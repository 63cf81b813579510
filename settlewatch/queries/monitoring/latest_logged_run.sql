-- The run that started last according to the log.
SELECT origin.update_id AS run_id
FROM run_events
WHERE event_type = 'create_update' AND run_id IS NOT NULL
ORDER BY event_time DESC, run_id DESC
LIMIT 1
