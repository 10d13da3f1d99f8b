SELECT (SELECT avg(amount) FROM fraud_log JOIN transfers USING (txn_id)) AS fraud_avg,
       (SELECT avg(amount) FROM transfers ANTI JOIN fraud_log USING (txn_id)) AS normal_avg
