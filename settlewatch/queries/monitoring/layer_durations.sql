-- uses: flow_row_counts
WITH layers AS (
    SELECT run_id,
           CASE WHEN flow_name IN ('transactions_bronze', 'settlements_bronze') THEN 'bronze'
                WHEN flow_name IN ('transactions_parsed', 'transactions_quarantine', 'transactions_silver',
                                   'settlements_silver', 'settlements_quarantine') THEN 'silver'
                WHEN flow_name = 'reconciled' THEN 'gold' END AS layer,
           (epoch_us(max(last_time)) - epoch_us(min(first_time))) / 1e6 AS seconds
    FROM flow_row_counts GROUP BY ALL
)
SELECT run_id, max(seconds) FILTER (layer = 'bronze') AS bronze_duration,
       max(seconds) FILTER (layer = 'silver') AS silver_duration,
       max(seconds) FILTER (layer = 'gold') AS gold_duration,
       bronze_duration + silver_duration + gold_duration AS total_duration
FROM layers
GROUP BY run_id
