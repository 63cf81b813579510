-- uses: reconcile_rolling
WITH open_rows AS (
    SELECT *, reconciliation = 'ORPHAN RECORD' AS orphan, if(orphan, settlement_amount, amount) AS worth,
           if(orphan, settled_timestamp, initiated_timestamp) AS since,
           (epoch_us(TIMESTAMPTZ '2024-01-30 12:00:00+00') - epoch_us(since)) / 3600e6 AS age_hours
    FROM reconcile_rolling WHERE flag = 1
)
SELECT reconciliation, payee_bank,
       CASE WHEN age_hours < 24 THEN 'under_1d' WHEN age_hours < 72 THEN '1d_to_3d'
            WHEN age_hours < 168 THEN '3d_to_7d' ELSE '7d_plus' END AS age_band,
       count(*) AS row_count, sum(worth)::DECIMAL(20, 2) AS total_amount, min(since) AS oldest_time
FROM open_rows
GROUP BY ALL
