-- uses: standardize_transactions
SELECT txn_id, status, npci_response_code, amount, initiated_timestamp,
       first(status) OVER in_order AS first_status, first(msg_timestamp) OVER in_order AS first_seen,
       msg_timestamp AS last_seen, row_number() OVER in_order AS message_count
FROM standardize_transactions
WINDOW in_order AS (PARTITION BY txn_id ORDER BY msg_timestamp, msg_partition, msg_offset)
QUALIFY lead(txn_id) OVER in_order IS NULL
