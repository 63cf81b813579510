-- uses: checked_transactions
SELECT * EXCLUDE (verdict) FROM checked_transactions WHERE verdict = 'quarantined'
