WITH owners AS (
    SELECT account_id AS sender_account_id, name FROM accounts JOIN app_users USING (user_id)
)
SELECT name, 2 * count(fraud_id) + sum(amount)::DOUBLE / 100000 AS fraud_score
FROM transfers JOIN owners USING (sender_account_id) LEFT JOIN fraud_log USING (txn_id)
GROUP BY ALL
ORDER BY fraud_score DESC, name NULLS LAST
