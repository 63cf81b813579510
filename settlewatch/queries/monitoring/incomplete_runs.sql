-- uses: progress_events, flow_row_counts
WITH starts AS (
    SELECT origin.update_id AS run_id, min(event_time) AS started_at
    FROM run_events WHERE event_type = 'create_update' AND run_id IS NOT NULL GROUP BY ALL
), progress AS (
    SELECT run_id, max(last_time) AS last_progress FROM flow_row_counts GROUP BY ALL
), expected AS (
    SELECT *, unnest(range(8)) AS place,
           unnest(['bronze', 'bronze', 'silver', 'silver', 'silver', 'silver', 'silver', 'gold']) AS layer,
           unnest(['transactions_bronze', 'settlements_bronze', 'transactions_parsed', 'transactions_quarantine',
                   'transactions_silver', 'settlements_silver', 'settlements_quarantine', 'reconciled']) AS flow_name
    FROM job_runs FULL JOIN starts USING (run_id) FULL JOIN progress USING (run_id)
)
SELECT run_id, run_date, started_at, last_progress, arg_min(layer, place) AS stopped_in_layer,
       string_agg(flow_name, ',' ORDER BY place) AS missing_flows
FROM expected ANTI JOIN (FROM progress_events WHERE output_rows IS NOT NULL) USING (run_id, flow_name)
GROUP BY ALL
