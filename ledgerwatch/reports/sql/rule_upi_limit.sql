SELECT txn_id, 'UPI > 1 Lakh' AS reason
FROM transfers JOIN payment_methods USING (payment_id)
WHERE method_type = 'UPI' AND amount > 100000
