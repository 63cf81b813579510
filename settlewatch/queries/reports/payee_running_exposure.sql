-- uses: reconcile_rolling
SELECT p.txn_id, p.payee_vpa, p.initiated_timestamp, p.amount, count(o.txn_id) AS open_count,
       coalesce(sum(o.amount), 0)::DECIMAL(20, 2) AS open_amount
FROM reconcile_rolling AS p
LEFT JOIN reconcile_rolling AS o
  ON o.payee_vpa = p.payee_vpa AND o.initiated_timestamp <= p.initiated_timestamp
 AND if(o.settlement_status = 'SETTLED', o.settled_timestamp, TIMESTAMPTZ 'infinity') > p.initiated_timestamp
WHERE p.payee_vpa IS NOT NULL
GROUP BY ALL
