-- The data lines of all files with the rules they break and their verdict.
-- uses: typed_lines
SELECT *, ends_with(file_name, '.csv') AS is_csv,
       concat_ws(',',
           CASE WHEN txn_id IS NULL THEN 'txn_id' END,
           CASE WHEN rrn IS NULL THEN 'rrn' END,
           CASE WHEN settlement_amount IS NULL THEN 'settlement_amount' END,
           CASE WHEN settled_timestamp IS NULL THEN 'settled_timestamp' END,
           CASE WHEN settlement_amount <= 0 OR settlement_amount >= 100000 THEN 'amount_range' END,
           CASE WHEN upper(settlement_status) NOT IN ('SETTLED', 'PENDING') THEN 'settlement_status' END
       ) AS failed_rules,
       CASE WHEN failed_rules <> '' THEN 'quarantined'
            WHEN settlement_status IS NULL THEN 'undecided'
            ELSE 'valid' END AS verdict
FROM typed_lines
