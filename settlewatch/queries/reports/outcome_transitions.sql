-- uses: outcome_history
SELECT earlier.reconciliation AS from_outcome, later.reconciliation AS to_outcome, count(*) AS change_count,
       avg(epoch_us(later.valid_from) - epoch_us(earlier.valid_from)) / 3600e6 AS mean_hours,
       max(epoch_us(later.valid_from) - epoch_us(earlier.valid_from)) / 3600e6 AS max_hours
FROM outcome_history AS earlier
JOIN outcome_history AS later ON later.txn_id = earlier.txn_id AND later.version_no = earlier.version_no + 1
GROUP BY ALL
