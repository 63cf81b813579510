-- uses: standardize_transactions, valid_settlements, outcome_table, reconcile_rolling
WITH payments AS (
    SELECT DISTINCT ON (txn_id) * FROM standardize_transactions
    ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
), settlements AS (
    SELECT DISTINCT ON (txn_id) * FROM valid_settlements ORDER BY landed_at DESC, file_name DESC, line_no DESC
), latest AS (
    SELECT txn_id, reconciliation
    FROM (FROM payments WHERE status <> 'FAILED')
    FULL JOIN settlements USING (txn_id)
    JOIN outcome_table
      ON pair = concat(status, '/', settlement_status)
     AND stale = coalesce(initiated_timestamp < TIMESTAMPTZ '2024-01-29 12:00:00+00', false)
     AND timely = coalesce(if(settlement_status IS NULL, txn_date::DATE + 1 > DATE '2024-01-30',
                              txn_date::DATE + 1 >= settlement_date), false)
)
SELECT txn_id, coalesce(reconcile_rolling.reconciliation, 'ABSENT') AS first_outcome,
       coalesce(latest.reconciliation, 'ABSENT') AS latest_outcome
FROM reconcile_rolling FULL JOIN latest USING (txn_id)
WHERE first_outcome <> latest_outcome
