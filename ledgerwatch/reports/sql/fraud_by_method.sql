SELECT method_type, count(fraud_id) AS fraud_count
FROM fraud_log JOIN transfers USING (txn_id) JOIN payment_methods USING (payment_id)
GROUP BY ALL
