-- uses: gold_states
SELECT runs AS run_no, reconciliation, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS payment_total,
       coalesce(sum(settlement_amount), 0)::DECIMAL(20, 2) AS settlement_total
FROM gold_states
WHERE state LIKE 'run%'
GROUP BY ALL
