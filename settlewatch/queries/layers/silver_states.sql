-- The silver rows of both feeds in each state of the warehouse.
-- uses: appended_rows, warehouse_states
WITH valid AS (
    SELECT * REPLACE (source || '_silver' AS table_name),
           if(source = 'transactions', INTERVAL 20 MINUTES, INTERVAL 24 HOURS) AS delay,
           date_trunc('millisecond', max(event_time) FILTER (run_no < 3) OVER (PARTITION BY source)) - delay AS watermark
    FROM appended_rows WHERE table_name LIKE '%bronze' AND verdict = 'valid'
), rebuilt AS (
    FROM valid WHERE run_no < 3 QUALIFY row_number() OVER (PARTITION BY source, txn_id ORDER BY arrival_rank) = 1
), resumed AS (
    FROM valid ANTI JOIN (FROM rebuilt WHERE event_time + delay > watermark) USING (source, txn_id)
    WHERE run_no = 3 AND (watermark IS NULL OR event_time > watermark)
    QUALIFY row_number() OVER (PARTITION BY source, txn_id ORDER BY arrival_rank) = 1
)
FROM appended_rows JOIN warehouse_states ON run_no <= runs AND state LIKE 'run%' WHERE table_name LIKE '%silver'
UNION ALL BY NAME
FROM (FROM rebuilt UNION ALL FROM resumed) JOIN warehouse_states ON run_no <= runs AND state NOT LIKE 'run%'
