WITH u AS (FROM app_users UNION ALL BY NAME FROM incoming_users),
a AS (FROM accounts UNION ALL BY NAME FROM incoming_accounts),
m AS (FROM payment_methods UNION ALL BY NAME FROM incoming_methods),
t AS (FROM transfers UNION ALL BY NAME FROM incoming_transfers),
checked AS (
    SELECT 'app_users' AS table_name, user_id AS row_key, MAP {
        'primary_key:user_id': user_id IS NULL OR count(*) OVER (PARTITION BY user_id) > 1,
        'length:name': length(name) > 50,
        'length:email': length(email) > 100,
        'length:mobile': length(mobile) > 15
    } AS broken
    FROM u
    UNION ALL
    SELECT 'accounts', account_id, MAP {
        'primary_key:account_id': account_id IS NULL OR count(*) OVER (PARTITION BY account_id) > 1,
        'foreign_key:user_id':
            user_id IS NOT NULL AND NOT EXISTS (FROM u WHERE u.user_id = a.user_id),
        'non_negative:balance': balance < 0,
        'length:account_status': length(account_status) > 20
    }
    FROM a
    UNION ALL
    SELECT 'payment_methods', payment_id, MAP {
        'primary_key:payment_id': payment_id IS NULL OR count(*) OVER (PARTITION BY payment_id) > 1,
        'not_null:user_id': user_id IS NULL,
        'not_null:method_type': coalesce(method_type, '') = '',
        'foreign_key:user_id':
            user_id IS NOT NULL AND NOT EXISTS (FROM u WHERE u.user_id = m.user_id),
        'length:method_type': length(method_type) > 20,
        'length:payment_status': length(payment_status) > 20
    }
    FROM m
    UNION ALL
    SELECT 'transfers', txn_id, MAP {
        'primary_key:txn_id': txn_id IS NULL OR count(*) OVER (PARTITION BY txn_id) > 1,
        'not_null:sender_account_id': sender_account_id IS NULL,
        'not_null:receiver_account_id': receiver_account_id IS NULL,
        'not_null:payment_id': payment_id IS NULL,
        'not_null:amount': amount IS NULL,
        'foreign_key:sender_account_id': sender_account_id IS NOT NULL
            AND NOT EXISTS (FROM a WHERE account_id = sender_account_id),
        'foreign_key:receiver_account_id': receiver_account_id IS NOT NULL
            AND NOT EXISTS (FROM a WHERE account_id = receiver_account_id),
        'foreign_key:payment_id':
            payment_id IS NOT NULL AND NOT EXISTS (FROM m WHERE m.payment_id = t.payment_id),
        'length:txn_status': length(txn_status) > 20
    }
    FROM t
    UNION ALL
    SELECT 'fraud_log', fraud_id, MAP {
        'primary_key:fraud_id': fraud_id IS NULL OR count(*) OVER (PARTITION BY fraud_id) > 1,
        'not_null:txn_id': txn_id IS NULL,
        'foreign_key:txn_id':
            txn_id IS NOT NULL AND NOT EXISTS (FROM t WHERE t.txn_id = fraud_log.txn_id),
        'length:reason': length(reason) > 100,
        'length:case_status': length(case_status) > 20
    }
    FROM fraud_log
)
SELECT table_name, entry.key AS constraint_name, row_key, count(*) AS row_count
FROM (SELECT table_name, row_key, unnest(map_entries(broken)) AS entry FROM checked)
WHERE entry.value
GROUP BY ALL
