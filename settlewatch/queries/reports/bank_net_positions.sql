-- uses: reconcile_rolling
WITH moves AS (
    SELECT * FROM reconcile_rolling
    WHERE flag = 0 AND settlement_date IS NOT NULL AND payer_bank IS NOT NULL AND payee_bank IS NOT NULL
), outgoing AS (
    SELECT payer_bank AS bank, settlement_date, sum(settlement_amount) AS money FROM moves GROUP BY ALL
), incoming AS (
    SELECT payee_bank AS bank, settlement_date, sum(settlement_amount) AS money FROM moves GROUP BY ALL
)
SELECT bank, settlement_date, coalesce(outgoing.money, 0)::DECIMAL(20, 2) AS paid,
       coalesce(incoming.money, 0)::DECIMAL(20, 2) AS received, (received - paid)::DECIMAL(20, 2) AS net,
       (sum(net) OVER (PARTITION BY bank ORDER BY settlement_date))::DECIMAL(20, 2) AS running_net
FROM outgoing FULL JOIN incoming USING (bank, settlement_date)
