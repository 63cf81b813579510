-- uses: valid_settlements
SELECT * FROM valid_settlements
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY landed_at, file_name, line_no) = 1
