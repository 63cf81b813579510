-- uses: clean_settlements
SELECT txn_id, rrn, settlement_amount::VARCHAR AS settlement_amount, settlement_status,
       settlement_date::VARCHAR AS settlement_date,
       strftime(timezone('UTC', settled_timestamp) + INTERVAL 330 MINUTES, '%Y-%m-%dT%H:%M:%S+05:30')
           AS settled_timestamp
FROM clean_settlements
