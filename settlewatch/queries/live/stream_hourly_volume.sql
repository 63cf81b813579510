-- uses: clean_transactions
SELECT txn_date, txn_hour, channel, status, count(*) AS payment_count,
       sum(amount)::DECIMAL(20, 2) AS total_amount, sum(late_flag)::BIGINT AS late_count
FROM clean_transactions
GROUP BY ALL
