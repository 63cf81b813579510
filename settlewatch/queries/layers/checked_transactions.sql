-- Every parsed message with the rules it breaks and its verdict.
-- uses: parse_transactions
SELECT *,
       concat_ws(',',
           CASE WHEN txn_id IS NULL THEN 'txn_id' END,
           CASE WHEN rrn IS NULL THEN 'rrn' END,
           CASE WHEN amount IS NULL THEN 'amount' END,
           CASE WHEN initiated_timestamp IS NULL THEN 'initiated_timestamp' END,
           CASE WHEN npci_response_code IS NULL AND status <> 'PENDING' THEN 'response_code' END,
           CASE WHEN amount <= 0 OR amount >= 100000 THEN 'amount_range' END,
           CASE WHEN upper(status) NOT IN ('SUCCESS', 'FAILED', 'PENDING') THEN 'status' END,
           CASE WHEN channel NOT IN ('APP', 'QR', 'COLLECT') THEN 'channel' END,
           CASE WHEN txn_type NOT IN ('P2P', 'P2M') THEN 'txn_type' END) AS failed_rules,
       CASE WHEN failed_rules <> '' THEN 'quarantined'
            WHEN status IS NULL OR channel IS NULL OR txn_type IS NULL THEN 'undecided'
            ELSE 'valid' END AS verdict
FROM parse_transactions
