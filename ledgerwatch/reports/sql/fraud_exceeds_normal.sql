WITH owners AS (
    SELECT account_id AS sender_account_id, name FROM accounts JOIN app_users USING (user_id)
)
SELECT name
FROM transfers JOIN owners USING (sender_account_id) LEFT JOIN fraud_log USING (txn_id)
GROUP BY ALL
HAVING sum(if(fraud_id IS NULL, -amount, amount)) > 0
