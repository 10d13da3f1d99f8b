WITH offences AS (
    SELECT sender_account_id AS account_id, count(*) AS fraud_count
    FROM fraud_log JOIN transfers USING (txn_id)
    GROUP BY ALL
)
SELECT account_id, name, fraud_count
FROM offences JOIN accounts USING (account_id) JOIN app_users USING (user_id)
WHERE fraud_count > 1 AND account_status = 'BLOCKED'
