-- uses: bronze_rows
SELECT source, txn_id, count(*) AS copies, arg_min(status, arrival_rank) AS first_status,
       arg_max(status, arrival_rank) AS last_status, count(DISTINCT (status, amount, rrn)) > 1 AS conflicting,
       (epoch_us(max(arrived)) - epoch_us(min(arrived))) / 1e6 AS arrival_span_seconds
FROM bronze_rows
WHERE verdict = 'valid'
GROUP BY source, txn_id
HAVING copies >= 2
