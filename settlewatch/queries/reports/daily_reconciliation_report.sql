-- uses: reconcile_rolling
WITH gold AS (
    SELECT *, reconciliation = 'ORPHAN RECORD' AS orphan, if(orphan, settlement_amount, amount) AS worth,
           timezone('UTC', if(orphan, settled_timestamp, initiated_timestamp))::DATE AS business_date
    FROM reconcile_rolling
), days AS (
    SELECT business_date, count(*) AS row_count, count(*) FILTER (flag = 0) AS reconciled_count,
           coalesce(sum(worth) FILTER (flag = 0), 0)::DECIMAL(20, 2) AS reconciled_amount,
           count(*) FILTER (flag = 1) AS exception_count,
           coalesce(sum(worth) FILTER (flag = 1), 0)::DECIMAL(20, 2) AS exception_amount,
           avg((orphan OR reconciliation IN ('DISCREPANCY UNSETTLED SUCCESS', 'DISCREPANCY STALE PENDING'))::INT)
               AS discrepancy_rate
    FROM gold GROUP BY ALL
)
SELECT *, (sum(exception_amount) OVER (ORDER BY business_date))::DECIMAL(20, 2) AS backlog_amount FROM days
