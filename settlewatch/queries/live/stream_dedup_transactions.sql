-- uses: admitted_rows
SELECT run_no, txn_id, status, amount, event_time AS initiated_timestamp, container::INT AS msg_partition,
       "position" AS msg_offset
FROM admitted_rows
WHERE source = 'transactions'
