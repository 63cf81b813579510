-- uses: bronze_rows, admitted_rows
SELECT source, txn_id, status, amount, event_time, arrived AS arrival_time
FROM bronze_rows ANTI JOIN admitted_rows USING (source, txn_id)
WHERE verdict = 'valid'
QUALIFY row_number() OVER (PARTITION BY source, txn_id ORDER BY arrival_rank) = 1
