-- uses: reconcile_rolling
SELECT reconciliation, flag, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS payment_total,
       coalesce(sum(settlement_amount), 0)::DECIMAL(20, 2) AS settlement_total,
       count(*) / (SELECT count(*) FROM reconcile_rolling) AS row_share
FROM reconcile_rolling
GROUP BY reconciliation, flag
