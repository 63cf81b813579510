-- uses: rows_by_run, watermark_drops_by_run
WITH lags AS (
    SELECT source, amount,
           epoch_us(watermark) + if(source = 'transactions', 20, 1440)::BIGINT * 60000000 - epoch_us(event_time) AS lag
    FROM rows_by_run JOIN watermark_drops_by_run USING (run_id, source)
    WHERE verdict = 'valid'
), candidates AS (
    SELECT source, unnest([5, 20, 60, 360, 1440, 4320, 10080]) AS delay_minutes
    FROM unnest(['transactions', 'settlements']) AS sources(source)
)
SELECT source, delay_minutes, count(*) FILTER (lag >= delay_minutes * 60e6) AS dropped_rows,
       coalesce(sum(amount) FILTER (lag >= delay_minutes * 60e6), 0)::DECIMAL(20, 2) AS dropped_amount,
       dropped_rows / count(*) AS dropped_share
FROM candidates LEFT JOIN lags USING (source)
GROUP BY source, delay_minutes
