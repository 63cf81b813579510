-- uses: clean_transactions, checked_lines
WITH settlements AS (
    SELECT DISTINCT txn_id, true AS answered FROM checked_lines WHERE verdict = 'valid'
), counts AS (
    SELECT count(*) AS gold_count,
           count(*) FILTER (status = 'SUCCESS' AND answered IS NULL) AS gold_discrep_unsettled_success_count,
           count(*) FILTER (status = 'PENDING' AND answered IS NULL AND txn_date::DATE + 1 < DATE '2024-01-30')
               AS gold_discrep_stale_pending_count,
           count(*) FILTER (status IS NULL) AS orphan_record_count
    FROM (SELECT * FROM clean_transactions WHERE status <> 'FAILED') FULL JOIN settlements USING (txn_id)
)
SELECT 'run_1' AS run_id, TIMESTAMPTZ '2024-01-30 12:00:00+00' AS run_date, *,
       (gold_discrep_unsettled_success_count + gold_discrep_stale_pending_count + orphan_record_count)
           / greatest(gold_count, 1) AS discrepancy_rate
FROM counts
