-- The valid lines of *.csv files, standardized but not deduplicated.
-- uses: checked_lines
SELECT * EXCLUDE (rescued_columns, rescued_data, is_csv, failed_rules, verdict)
         REPLACE (upper(settlement_status) AS settlement_status)
FROM checked_lines
WHERE is_csv AND verdict = 'valid'
