-- uses: reconcile_rolling
WITH transfers AS (
    FROM reconcile_rolling WHERE flag = 0 AND settlement_date IS NOT NULL AND payer_bank <> payee_bank
), seen_from_each_side AS (
    SELECT settlement_date, payer_bank AS debtor_bank, payee_bank AS creditor_bank, settlement_amount AS owed
    FROM transfers
    UNION ALL
    SELECT settlement_date, payee_bank, payer_bank, -settlement_amount FROM transfers
)
SELECT settlement_date, debtor_bank, creditor_bank, count(*) AS payment_count,
       sum(abs(owed))::DECIMAL(20, 2) AS gross_amount, sum(owed)::DECIMAL(20, 2) AS net_amount
FROM seen_from_each_side
GROUP BY ALL
HAVING net_amount > 0 OR net_amount = 0 AND debtor_bank < creditor_bank
