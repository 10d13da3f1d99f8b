WITH owners AS (SELECT account_id, name FROM accounts JOIN app_users USING (user_id))
SELECT txn_id, payer.name AS sender_name, payee.name AS receiver_name, amount
FROM transfers
JOIN owners payer ON payer.account_id = sender_account_id
JOIN owners payee ON payee.account_id = receiver_account_id
