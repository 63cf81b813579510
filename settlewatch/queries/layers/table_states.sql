-- The rows and the money of the layers' tables and of the view, in each state of the warehouse.
-- uses: appended_rows, silver_states, gold_states, warehouse_states
WITH of_feeds AS (
    SELECT state, table_name, source, if(table_name = 'transactions_bronze', NULL, amount) AS amount
    FROM appended_rows JOIN warehouse_states ON run_no <= runs WHERE table_name NOT LIKE '%silver'
    UNION ALL SELECT state, table_name, source, amount FROM silver_states
    UNION ALL SELECT state, 'reconcilable_transactions', source, amount FROM silver_states
              WHERE source = 'transactions' AND status <> 'FAILED'
), stored(state, table_name, paid, settled) AS (
    SELECT state, table_name, if(source = 'transactions', amount, NULL), if(source = 'settlements', amount, NULL)
    FROM of_feeds
    UNION ALL SELECT state, 'reconciled', amount, settlement_amount FROM gold_states
)
SELECT state, runs, table_name, count(stored.state) AS row_count,
       coalesce(sum(paid), 0)::DECIMAL(20, 2) AS payment_total,
       coalesce(sum(settled), 0)::DECIMAL(20, 2) AS settlement_total
FROM (
    SELECT *, unnest(['transactions_bronze', 'settlements_bronze', 'transactions_parsed', 'transactions_quarantine',
                      'transactions_silver', 'settlements_quarantine', 'settlements_silver', 'reconciled',
                      'reconcilable_transactions']) AS table_name
    FROM warehouse_states
)
LEFT JOIN stored USING (state, table_name)
GROUP BY state, runs, table_name
