SELECT txn_id, 'Wallet > 10K' AS reason
FROM transfers JOIN payment_methods USING (payment_id)
WHERE method_type = 'WALLET' AND amount > 10000
