SELECT sender_account_id, max(amount) AS max_amount
FROM transfers SEMI JOIN fraud_log USING (txn_id)
GROUP BY ALL
