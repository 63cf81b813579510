-- uses: reconcile_rolling
SELECT payee_bank,
       (row_number() OVER (PARTITION BY payee_bank ORDER BY sum(amount) DESC, payee_vpa))::INT AS payee_rank,
       payee_vpa, count(*) AS open_count, sum(amount)::DECIMAL(20, 2) AS open_amount,
       min(initiated_timestamp) AS oldest_time
FROM reconcile_rolling
WHERE reconciliation IN ('DISCREPANCY UNSETTLED SUCCESS', 'DISCREPANCY STATUS MISMATCH')
  AND payee_bank IS NOT NULL AND payee_vpa IS NOT NULL
GROUP BY payee_bank, payee_vpa
QUALIFY payee_rank <= 10
