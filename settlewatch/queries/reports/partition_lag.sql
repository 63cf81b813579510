SELECT msg_partition, timezone('UTC', msg_timestamp)::DATE AS arrival_date, count(*) AS message_count,
       avg(epoch_us(fetched_at) - epoch_us(msg_timestamp)) / 1e6 AS mean_lag_seconds,
       max(epoch_us(fetched_at) - epoch_us(msg_timestamp)) / 1e6 AS max_lag_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS traffic_share
FROM payment_messages
GROUP BY msg_partition, arrival_date
