-- uses: backfill_run_metrics, latest_logged_run
SELECT * FROM backfill_run_metrics SEMI JOIN latest_logged_run USING (run_id)
