SELECT sender_account_id,
       sum(if(amount > 100000, 2, 1) + if(fraud_id IS NULL, 0, 3))::BIGINT AS risk_score
FROM transfers LEFT JOIN fraud_log USING (txn_id)
GROUP BY ALL
ORDER BY risk_score DESC, sender_account_id
