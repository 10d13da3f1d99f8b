WITH owners AS (
    SELECT account_id AS sender_account_id, name, balance
    FROM accounts JOIN app_users USING (user_id)
)
SELECT name, balance, sum(amount)::DECIMAL(22, 2) AS total_txn
FROM transfers JOIN owners USING (sender_account_id)
GROUP BY ALL
HAVING total_txn > balance
