-- The gold rows in each state of the warehouse. The two ranks identify the message and the line.
-- uses: silver_states, valid_settlements, outcome_table
WITH payments AS (
    SELECT state, runs, today, txn_id, status, amount, timezone('UTC', event_time) AS began, arrival_rank AS message_rank
    FROM silver_states WHERE source = 'transactions' AND status <> 'FAILED'
), settlements AS (
    SELECT state, runs, today, kept.txn_id, status AS answer, settlement_amount, settlement_date, arrival_rank AS line_rank
    FROM silver_states AS kept JOIN valid_settlements ON container = file_name AND "position" = line_no
    WHERE source = 'settlements'
)
SELECT state, runs, reconciliation, amount, settlement_amount, message_rank, line_rank
FROM payments
FULL JOIN settlements USING (state, runs, today, txn_id)
JOIN outcome_table
  ON pair = concat(status, '/', answer)
 AND stale = coalesce(began < today - INTERVAL 12 HOURS, false)
 AND timely = coalesce(if(answer IS NULL, began::DATE + 1 > today, began::DATE + 1 >= settlement_date), false)
