-- uses: reconcile_rolling, checked_transactions, clean_transactions
SELECT txn_id, settlement_amount,
       CASE WHEN txn_id IN (SELECT txn_id FROM clean_transactions WHERE status = 'FAILED') THEN 'failed_payment'
            WHEN 'quarantined' IN verdicts THEN 'quarantined'
            WHEN 'undecided' IN verdicts THEN 'undecided'
            ELSE 'no_message' END AS cause,
       coalesce(len(verdicts), 0) AS message_count
FROM reconcile_rolling
LEFT JOIN (SELECT txn_id, list(verdict) AS verdicts FROM checked_transactions GROUP BY ALL) USING (txn_id)
WHERE reconciliation = 'ORPHAN RECORD'
