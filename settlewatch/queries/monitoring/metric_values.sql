-- The run history with one row per run and checked metric; values that are not finite are null.
-- uses: checked_metrics
SELECT run_id, run_date, checked_metrics.*, if(isfinite(stored), stored, NULL) AS metric_value
FROM (SELECT run_id, run_date, COLUMNS(* EXCLUDE (run_id, run_date))::DOUBLE FROM run_history)
     UNPIVOT INCLUDE NULLS (stored FOR metric IN (COLUMNS(* EXCLUDE (run_id, run_date))))
JOIN checked_metrics USING (metric)
