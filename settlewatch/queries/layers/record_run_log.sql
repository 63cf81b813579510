-- uses: refresh_all_layers
SELECT 'run_1' AS run_id, table_name AS flow_name, row_count AS output_rows FROM refresh_all_layers
UNION ALL
SELECT 'run_2', table_name, if(table_name = 'reconciled', row_count, 0) FROM refresh_all_layers
