-- uses: flow_row_counts, ingest_settlement_files
SELECT run_id, first_time AS run_start, last_time AS run_end, count(line_no) AS loaded_rows,
       count(rescued_columns) AS settlement_rescued_count
FROM flow_row_counts
LEFT JOIN ingest_settlement_files ON ingested_time > first_time AND ingested_time < last_time
WHERE flow_name = 'settlements_bronze'
GROUP BY ALL
