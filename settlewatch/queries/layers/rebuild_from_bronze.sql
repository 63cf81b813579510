-- uses: table_states
SELECT list_position(['run_1', 'run_2', 'rebuilt', 'resumed'], state) AS stage_no, * EXCLUDE (state, runs)
FROM table_states
WHERE stage_no > 0 AND table_name <> 'reconcilable_transactions'
