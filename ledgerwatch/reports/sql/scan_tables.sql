WITH counted AS (
    SELECT 'app_users' AS table_name, count(*) AS row_count,
           ['user_id', 'name', 'email', 'mobile'] AS names,
           [count(user_id), count(name), count(email), count(mobile)] AS filled
    FROM app_users
    UNION ALL
    SELECT 'accounts', count(*),
           ['account_id', 'user_id', 'balance', 'account_status'],
           [count(account_id), count(user_id), count(balance), count(account_status)]
    FROM accounts
    UNION ALL
    SELECT 'payment_methods', count(*),
           ['payment_id', 'user_id', 'method_type', 'payment_status'],
           [count(payment_id), count(user_id), count(method_type), count(payment_status)]
    FROM payment_methods
    UNION ALL
    SELECT 'transfers', count(*),
           ['txn_id', 'sender_account_id', 'receiver_account_id', 'payment_id',
            'amount', 'txn_status', 'txn_time'],
           [count(txn_id), count(sender_account_id), count(receiver_account_id), count(payment_id),
            count(amount), count(txn_status), count(txn_time)]
    FROM transfers
    UNION ALL
    SELECT 'fraud_log', count(*),
           ['fraud_id', 'txn_id', 'reason', 'fraud_time', 'case_status'],
           [count(fraud_id), count(txn_id), count(reason), count(fraud_time), count(case_status)]
    FROM fraud_log
)
SELECT table_name, unnest(names) AS column_name, row_count, row_count - unnest(filled) AS null_count
FROM counted
