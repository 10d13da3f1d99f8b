SELECT account_id, fraud_id, fraud_time AS blocked_at,
       account_status IS NOT DISTINCT FROM 'BLOCKED' AS already_blocked
FROM fraud_log JOIN transfers USING (txn_id) JOIN accounts ON account_id = sender_account_id
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fraud_id) = 2
