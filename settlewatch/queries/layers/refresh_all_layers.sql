-- uses: ingest_payment_messages, ingest_settlement_files, parse_transactions, quarantine_transactions
-- uses: clean_transactions, quarantine_settlements, clean_settlements, reconcile_rolling
SELECT table_name, row_count, coalesce(payments, 0)::DECIMAL(20, 2) AS payment_total,
       coalesce(settlements, 0)::DECIMAL(20, 2) AS settlement_total
FROM (
    SELECT 'transactions_bronze', count(*), NULL, NULL FROM ingest_payment_messages
    UNION ALL SELECT 'settlements_bronze', count(*), NULL, sum(settlement_amount) FROM ingest_settlement_files
    UNION ALL SELECT 'transactions_parsed', count(*), sum(amount), NULL FROM parse_transactions
    UNION ALL SELECT 'transactions_quarantine', count(*), sum(amount), NULL FROM quarantine_transactions
    UNION ALL SELECT 'transactions_silver', count(*), sum(amount), NULL FROM clean_transactions
    UNION ALL SELECT 'settlements_quarantine', count(*), NULL, sum(settlement_amount) FROM quarantine_settlements
    UNION ALL SELECT 'settlements_silver', count(*), NULL, sum(settlement_amount) FROM clean_settlements
    UNION ALL SELECT 'reconciled', count(*), sum(amount), sum(settlement_amount) FROM reconcile_rolling
) AS totals(table_name, row_count, payments, settlements)
