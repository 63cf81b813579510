-- The outcome for each pair of statuses and each answer to the two time tests. "Timely" is: due on or
-- after the settlement date or, without a settlement, due after the clock's date.
SELECT pair, stale, timely,
       CASE pair
           WHEN 'SUCCESS/SETTLED' THEN 'RECONCILED'
           WHEN 'SUCCESS/PENDING' THEN 'DISCREPANCY STATUS MISMATCH'
           WHEN 'SUCCESS/' THEN 'DISCREPANCY UNSETTLED SUCCESS'
           WHEN 'PENDING/SETTLED' THEN 'SETTLED RECONCILED'
           WHEN 'PENDING/PENDING' THEN if(stale, 'STALE PENDING', if(timely, 'PENDING', 'UNKNOWN'))
           WHEN 'PENDING/' THEN if(timely, 'PENDING WITHIN SLA', if(stale, 'DISCREPANCY STALE PENDING', 'UNKNOWN'))
           ELSE 'ORPHAN RECORD'
       END AS reconciliation,
       if(pair IN ('SUCCESS/SETTLED', 'PENDING/SETTLED'), 0, 1) AS flag
FROM unnest(['SUCCESS/SETTLED', 'SUCCESS/PENDING', 'SUCCESS/', 'PENDING/SETTLED', 'PENDING/PENDING', 'PENDING/',
             '/SETTLED', '/PENDING']) AS pairs(pair),
     unnest([true, false]) AS first_test(stale),
     unnest([true, false]) AS second_test(timely)
