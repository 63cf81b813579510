SELECT msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count, lag(msg_timestamp) OVER in_order AS time_before,
       msg_timestamp AS time_after
FROM payment_messages
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
