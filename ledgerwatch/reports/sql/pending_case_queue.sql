WITH open_cases AS (
    SELECT txn_id, count(*) AS pending_flags, min(fraud_time) AS opened_at
    FROM fraud_log
    WHERE case_status = 'Pending'
    GROUP BY ALL
), records AS (
    SELECT sender_account_id, count(*) AS sender_flags
    FROM fraud_log JOIN transfers USING (txn_id)
    GROUP BY ALL
), owners AS (
    SELECT account_id AS sender_account_id, name FROM accounts JOIN app_users USING (user_id)
)
SELECT txn_id, sender_account_id, name AS sender_name, method_type, amount,
       pending_flags, opened_at, sender_flags,
       row_number() OVER (ORDER BY pending_flags DESC, amount DESC, txn_id) AS queue_position
FROM open_cases
JOIN transfers USING (txn_id)
JOIN records USING (sender_account_id)
LEFT JOIN owners USING (sender_account_id)
LEFT JOIN payment_methods USING (payment_id)
