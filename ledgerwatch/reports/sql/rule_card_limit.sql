SELECT txn_id, 'Card > 10 Lakh' AS reason
FROM transfers JOIN payment_methods USING (payment_id)
WHERE method_type IN ('CREDIT_CARD', 'DEBIT_CARD') AND amount > 1000000
