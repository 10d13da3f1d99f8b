SELECT method_type,
       ((20000 * count(fraud_id) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS fraud_ratio
FROM transfers JOIN payment_methods USING (payment_id) LEFT JOIN fraud_log USING (txn_id)
GROUP BY ALL
