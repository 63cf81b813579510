-- The rows that each of four runs reads and writes per streamed table.
-- uses: table_states
WITH gains AS (
    SELECT state, table_name, row_count - lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY runs) AS gained
    FROM table_states WHERE state LIKE 'run%' AND table_name NOT LIKE 'reconcil%'
)
SELECT own.state AS run_id, own.table_name AS query_name, bronze.gained AS input_rows, own.gained AS output_rows
FROM gains AS own
JOIN gains AS bronze ON bronze.state = own.state AND bronze.table_name = split_part(own.table_name, '_', 1) || '_bronze'
