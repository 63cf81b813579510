-- uses: standardize_transactions
SELECT *, TIMESTAMPTZ '2024-01-30 12:00:00+00' AS silver_processed_timestamp
FROM standardize_transactions
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
