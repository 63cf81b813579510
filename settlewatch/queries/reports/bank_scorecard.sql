-- uses: clean_transactions, reconcile_rolling
SELECT ['bank_channel', 'bank', NULL, 'total'][grouping(payer_bank, channel) + 1] AS scope, payer_bank, channel,
       count(*) AS payment_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
       count(*) FILTER (status = 'FAILED') AS failed_count, count(*) FILTER (late_flag = 1) AS late_count,
       count(*) FILTER (flag = 0) AS reconciled_count,
       reconciled_count / nullif(payment_count - failed_count, 0) AS reconciled_rate
FROM clean_transactions LEFT JOIN (SELECT txn_id, flag FROM reconcile_rolling) USING (txn_id)
GROUP BY ROLLUP (payer_bank, channel)
HAVING payment_count > 0
