-- uses: checked_lines
WITH files AS (
    SELECT file_name, min(landed_at) AS landed_at, ends_with(file_name, '.csv') AS is_csv,
           bool_or(line_no = 1 AND line_text =
               'txn_id,rrn,settlement_amount,settlement_status,settlement_date,settled_timestamp') AS header_ok,
           list(line_text ORDER BY line_no) FILTER (line_no > 1 AND trim(line_text, ' ') <> '') AS texts
    FROM settlement_lines GROUP BY file_name
), totals AS (
    SELECT file_name, count(line_no) AS data_lines, count(rescued_columns) AS rescued_lines,
           count(*) FILTER (verdict = 'quarantined') AS rejected_lines,
           coalesce(sum(settlement_amount), 0)::DECIMAL(20, 2) AS total_amount
    FROM files LEFT JOIN checked_lines USING (file_name) GROUP BY ALL
)
SELECT * EXCLUDE (texts),
       if(data_lines > 0, nullif(first(file_name) OVER copies, file_name), NULL) AS copy_of
FROM files JOIN totals USING (file_name)
WINDOW copies AS (PARTITION BY texts ORDER BY landed_at, file_name)
