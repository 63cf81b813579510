-- uses: checked_transactions
WITH memberships AS (
    SELECT verdict, to_timestamp((floor(epoch(msg_timestamp) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM checked_transactions
)
SELECT window_start, window_start + INTERVAL 60 MINUTES AS window_end, count(*) AS message_count,
       count(*) FILTER (verdict = 'quarantined') AS rejected_count,
       rejected_count / message_count AS rejection_rate, message_count < 10 AS low_volume
FROM memberships
GROUP BY window_start
