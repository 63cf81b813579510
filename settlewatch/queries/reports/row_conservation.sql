-- uses: bronze_rows
WITH marked AS (
    SELECT *, verdict = 'valid'
              AND row_number() OVER (PARTITION BY source, verdict, txn_id ORDER BY arrival_rank) = 1 AS kept
    FROM bronze_rows
)
SELECT source, timezone('UTC', arrived)::DATE AS arrival_date, count(*) AS bronze_rows,
       count(*) FILTER (verdict = 'quarantined') AS quarantined_rows,
       count(*) FILTER (verdict = 'undecided') AS undecided_rows,
       count(*) FILTER (verdict = 'valid' AND NOT kept) AS duplicate_rows,
       count(*) FILTER (kept) AS silver_rows, count(*) FILTER (kept AND status <> 'FAILED') AS gold_rows
FROM marked
GROUP BY ALL
