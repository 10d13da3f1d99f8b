SELECT txn_id, 'Net Banking > 18 Lakh' AS reason
FROM transfers JOIN payment_methods USING (payment_id)
WHERE method_type = 'NET_BANKING' AND amount > 1800000
