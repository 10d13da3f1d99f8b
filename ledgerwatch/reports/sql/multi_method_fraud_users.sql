SELECT DISTINCT user_id
FROM fraud_log JOIN transfers USING (txn_id) JOIN accounts ON account_id = sender_account_id
WHERE (
    SELECT count(DISTINCT method_type) FROM payment_methods owned
    WHERE owned.user_id = accounts.user_id
) > 2
