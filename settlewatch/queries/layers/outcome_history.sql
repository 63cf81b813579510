-- uses: gold_snapshots
WITH changes AS (
    SELECT * FROM gold_snapshots
    WHERE delivery IS NULL
    QUALIFY reconciliation IS DISTINCT FROM lag(reconciliation) OVER (PARTITION BY txn_id ORDER BY clock)
)
SELECT txn_id, (row_number() OVER in_time)::INT AS version_no, reconciliation, clock AS valid_from,
       lead(clock) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY txn_id ORDER BY clock)
