SELECT sender_account_id, receiver_account_id, count(fraud_id) AS frauds
FROM fraud_log JOIN transfers USING (txn_id)
GROUP BY ALL
ORDER BY frauds DESC, sender_account_id, receiver_account_id
LIMIT 1
