-- uses: checked_transactions
SELECT * EXCLUDE (failed_rules, verdict)
         REPLACE (upper(status) AS status, lower(payer_vpa) AS payer_vpa, lower(payee_vpa) AS payee_vpa)
FROM checked_transactions
WHERE verdict = 'valid'
