-- uses: checked_transactions, checked_lines
SELECT 'transactions' AS source, msg_partition::VARCHAR AS container, msg_offset AS "position", txn_id, amount,
       concat_ws(',', if(status IS NULL, 'status', NULL), if(channel IS NULL, 'channel', NULL),
                 if(txn_type IS NULL, 'txn_type', NULL)) AS null_columns
FROM checked_transactions
WHERE verdict = 'undecided'
UNION ALL
SELECT 'settlements', file_name, line_no, txn_id, settlement_amount, 'settlement_status'
FROM checked_lines
WHERE is_csv AND verdict = 'undecided'
