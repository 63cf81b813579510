-- uses: admitted_rows, valid_settlements
SELECT run_no, s.* EXCLUDE (landed_at, ingested_time)
FROM valid_settlements AS s
JOIN admitted_rows ON source = 'settlements' AND container = file_name AND "position" = line_no
