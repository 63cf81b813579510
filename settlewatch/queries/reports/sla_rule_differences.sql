-- uses: reconcile_rolling, reconcile_calendar
SELECT txn_id, amount, initiated_timestamp, settlement_status, settlement_date,
       reconciliation AS rolling_outcome, calendar_outcome
FROM reconcile_rolling JOIN (SELECT txn_id, reconciliation AS calendar_outcome FROM reconcile_calendar) USING (txn_id)
WHERE rolling_outcome <> calendar_outcome
