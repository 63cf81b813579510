-- uses: checked_lines
SELECT * EXCLUDE (rescued_columns, rescued_data, is_csv, verdict)
FROM checked_lines
WHERE is_csv AND verdict = 'quarantined'
