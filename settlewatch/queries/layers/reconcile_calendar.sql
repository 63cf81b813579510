-- uses: matched_rows, outcome_table
SELECT m.* EXCLUDE (landed_at), reconciliation, flag
FROM matched_rows AS m
JOIN outcome_table
  ON pair = concat(status, '/', settlement_status)
 AND stale = coalesce(txn_date::DATE + 1 < if(settlement_status IS NULL, DATE '2024-01-30', settlement_date), false)
 AND timely = coalesce(if(settlement_status IS NULL, txn_date::DATE + 1 > DATE '2024-01-30',
                          txn_date::DATE + 1 >= settlement_date), false)
