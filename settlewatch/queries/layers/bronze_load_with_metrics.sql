-- uses: typed_lines
WITH runs(run_id, run_date, takes_early_rows) AS (
    VALUES ('run_1', TIMESTAMPTZ '2024-01-20 12:00:00+00', true), ('run_2', TIMESTAMPTZ '2024-01-30 12:00:00+00', false)
), arrivals AS (
    SELECT msg_timestamp AS arrived, 1 AS message, NULL AS line, NULL AS rescued_columns FROM payment_messages
    UNION ALL
    SELECT landed_at, NULL, 1, rescued_columns FROM typed_lines
)
SELECT run_id, run_date, count(message) AS txn_bronze_count, count(line) AS settlement_bronze_count,
       count(rescued_columns) AS settlement_rescued_count
FROM runs LEFT JOIN arrivals ON takes_early_rows = (arrived <= TIMESTAMPTZ '2024-01-20 12:00:00+00')
GROUP BY ALL
