SELECT txn_id, 'Inactive payment method' AS reason
FROM transfers JOIN payment_methods USING (payment_id)
WHERE payment_status = 'INACTIVE'
