-- uses: clean_transactions
WITH successes AS (
    SELECT * FROM clean_transactions WHERE status = 'SUCCESS' AND payer_bank IS NOT NULL
), grid AS (
    SELECT * FROM (SELECT DISTINCT payer_bank, txn_hour FROM successes),
                  (SELECT DISTINCT txn_date FROM clean_transactions)
), counts AS (
    SELECT payer_bank, txn_date, txn_hour, count(txn_id) AS success_count
    FROM grid LEFT JOIN successes USING (payer_bank, txn_date, txn_hour)
    GROUP BY ALL
)
SELECT *, avg(success_count) OVER series AS usual_mean, stddev_samp(success_count) OVER series AS usual_stddev,
       (success_count - usual_mean) / nullif(usual_stddev, 0) AS zscore
FROM counts
WINDOW series AS (PARTITION BY payer_bank, txn_hour)
QUALIFY abs(zscore) > 1.8
