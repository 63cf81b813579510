-- uses: checked_transactions, checked_lines
WITH payments AS (
    SELECT count(DISTINCT txn_id) FILTER (verdict = 'valid') AS kept,
           count(*) FILTER (verdict = 'quarantined') AS rejected, count(*) AS taken
    FROM checked_transactions
), settlements AS (
    SELECT count(DISTINCT txn_id) FILTER (verdict = 'valid') AS kept,
           count(*) FILTER (verdict = 'quarantined') AS rejected, count(*) AS taken
    FROM checked_lines
)
SELECT 'run_1' AS run_id, TIMESTAMPTZ '2024-01-30 12:00:00+00' AS run_date,
       p.kept AS txn_silver_count, p.rejected AS txn_silver_reject_count,
       s.kept AS settlement_silver_count, s.rejected AS settlement_silver_rejected_count,
       if(p.taken > 0, p.rejected / p.taken, 0) AS txn_rejection_rate,
       if(s.taken > 0, s.rejected / s.taken, 0) AS settlement_rejection_rate
FROM payments AS p POSITIONAL JOIN settlements AS s
