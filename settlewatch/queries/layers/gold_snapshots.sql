-- Gold as it stood at every scheduled run, at both delivery cuts and, with all rows, at the end.
-- uses: matched_rows, outcome_table
WITH clocks AS (
    SELECT DISTINCT run_date AS clock, run_date AS cut, NULL::INT AS delivery FROM job_runs
    UNION ALL VALUES
        (TIMESTAMPTZ '2024-01-10 12:00:00+00', TIMESTAMPTZ '2024-01-10 12:00:00+00', 1),
        (TIMESTAMPTZ '2024-01-20 12:00:00+00', TIMESTAMPTZ '2024-01-20 12:00:00+00', 2),
        (TIMESTAMPTZ '2024-01-30 12:00:00+00', TIMESTAMPTZ 'infinity', 3)
), known AS (
    SELECT clock, delivery, txn_id, initiated_timestamp, txn_date::DATE + 1 AS due, settlement_date,
           if(msg_timestamp <= cut, status, NULL) AS sent, if(landed_at <= cut, settlement_status, NULL) AS answer
    FROM matched_rows JOIN clocks ON least(msg_timestamp, landed_at) <= cut
)
SELECT clock, delivery, txn_id, reconciliation
FROM known
JOIN outcome_table
  ON pair = concat(sent, '/', answer)
 AND stale = coalesce(initiated_timestamp < clock - INTERVAL 24 HOURS, false)
 AND timely = coalesce(if(answer IS NULL, due > timezone('UTC', clock)::DATE, due >= settlement_date), false)
