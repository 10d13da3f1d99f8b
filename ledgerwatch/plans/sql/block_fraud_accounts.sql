WITH offences AS (
    SELECT sender_account_id AS account_id, count(*) AS flags
    FROM fraud_log JOIN transfers USING (txn_id)
    GROUP BY ALL
)
SELECT account_id, user_id, balance,
       if(flags > 1, 'BLOCKED', account_status) AS account_status,
       coalesce(flags, 0) AS flag_count,
       flag_count > 1 AS blocked_by_sweep
FROM accounts LEFT JOIN offences USING (account_id)
