-- The bronze rows of both feeds in one shape; arrival_rank orders the rows of a feed.
-- uses: checked_transactions, checked_lines
SELECT 'transactions' AS source, txn_id, rrn, amount, upper(status) AS status, verdict, failed_rules,
       msg_timestamp AS arrived, initiated_timestamp AS event_time,
       row_number() OVER (ORDER BY msg_timestamp, msg_partition, msg_offset) AS arrival_rank,
       msg_partition::VARCHAR AS container, msg_offset AS "position"
FROM checked_transactions
UNION ALL
SELECT 'settlements', txn_id, rrn, settlement_amount, upper(settlement_status), verdict, failed_rules,
       landed_at, settled_timestamp, row_number() OVER (ORDER BY landed_at, file_name, line_no),
       file_name, line_no
FROM checked_lines
WHERE is_csv
