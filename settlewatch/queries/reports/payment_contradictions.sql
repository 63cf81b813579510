-- uses: clean_transactions
SELECT txn_id, payer_bank, status, amount,
       concat_ws(',',
           CASE WHEN status = 'SUCCESS' AND npci_response_code <> '00' THEN 'success_not_approved' END,
           CASE WHEN status = 'FAILED' AND npci_response_code = '00' THEN 'failure_approved' END,
           CASE WHEN msg_key IS NULL OR msg_key <> txn_id THEN 'key_is_not_id' END,
           CASE WHEN initiated_timestamp > msg_timestamp THEN 'sent_before_begun' END,
           CASE WHEN nullif(payer_vpa, '') = payee_vpa THEN 'pays_itself' END) AS contradictions
FROM clean_transactions
WHERE contradictions <> ''
