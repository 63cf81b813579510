-- uses: progress_events, latest_logged_run
SELECT * FROM progress_events SEMI JOIN latest_logged_run USING (run_id)
