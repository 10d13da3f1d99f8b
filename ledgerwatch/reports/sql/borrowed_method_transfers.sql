SELECT txn_id, payment_id, accounts.user_id AS account_user_id,
       payment_methods.user_id AS method_user_id, amount
FROM transfers
JOIN accounts ON account_id = sender_account_id
JOIN payment_methods USING (payment_id)
WHERE account_user_id <> method_user_id
