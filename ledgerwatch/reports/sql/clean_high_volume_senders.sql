SELECT sender_account_id
FROM transfers LEFT JOIN fraud_log USING (txn_id)
GROUP BY ALL
HAVING count(fraud_id) = 0 AND count(*) > 5
