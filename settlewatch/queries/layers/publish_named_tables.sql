-- uses: table_states, freeze_baseline, score_runs
SELECT runs AS run_no, table_name AS object_name, row_count, payment_total, settlement_total
FROM table_states WHERE state IN ('run_1', 'run_2', 'run_3')
UNION ALL
SELECT unnest([1, 2, 3]), *, 0, 0
FROM (
    SELECT 'run_metrics', count(*) FROM run_history
    UNION ALL SELECT 'baseline_statistics', count(*) FROM freeze_baseline
    UNION ALL SELECT 'scored_metrics', count(*) FROM score_runs
)
