-- One row per row that each of the three deliveries appends to a streamed table.
-- uses: bronze_rows, admitted_rows
WITH delivered AS (
    SELECT *, CASE WHEN arrived <= TIMESTAMPTZ '2024-01-10 12:00:00+00' THEN 1
                   WHEN arrived <= TIMESTAMPTZ '2024-01-20 12:00:00+00' THEN 2 ELSE 3 END AS run_no
    FROM bronze_rows
)
SELECT *, source || '_bronze' AS table_name FROM delivered
UNION ALL BY NAME SELECT *, 'transactions_parsed' AS table_name FROM delivered WHERE source = 'transactions'
UNION ALL BY NAME SELECT *, source || '_quarantine' AS table_name FROM delivered WHERE failed_rules <> ''
UNION ALL BY NAME SELECT * EXCLUDE (delay, watermark), source || '_silver' AS table_name FROM admitted_rows
