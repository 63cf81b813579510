-- The rows of both feeds that enter silver when the period arrives in three deliveries.
-- uses: bronze_rows
WITH valid AS (
    SELECT *, if(source = 'transactions', INTERVAL 20 MINUTES, INTERVAL 24 HOURS) AS delay,
           CASE WHEN arrived <= TIMESTAMPTZ '2024-01-10 12:00:00+00' THEN 1
                WHEN arrived <= TIMESTAMPTZ '2024-01-20 12:00:00+00' THEN 2 ELSE 3 END AS run_no
    FROM bronze_rows WHERE verdict = 'valid'
), watermarks AS (
    SELECT source, later AS run_no, date_trunc('millisecond', max(event_time)) - delay AS watermark
    FROM valid JOIN unnest([2, 3]) AS runs(later) ON run_no < later
    GROUP BY source, later, delay
), on_time AS (
    FROM valid LEFT JOIN watermarks USING (source, run_no)
    WHERE watermark IS NULL OR event_time > watermark
), candidates AS (
    FROM on_time QUALIFY row_number() OVER (PARTITION BY source, run_no, txn_id ORDER BY arrival_rank) = 1
), after_two AS (
    FROM candidates AS c
    WHERE run_no = 1 OR run_no = 2 AND NOT EXISTS (
        FROM candidates AS kept
        WHERE kept.run_no = 1 AND kept.source = c.source AND kept.txn_id = c.txn_id
          AND kept.event_time + kept.delay > c.watermark)
)
FROM after_two
UNION ALL
FROM candidates AS c
WHERE run_no = 3 AND NOT EXISTS (
    FROM after_two AS kept
    WHERE kept.source = c.source AND kept.txn_id = c.txn_id AND kept.event_time + kept.delay > c.watermark)
