SELECT DISTINCT sender_account_id
FROM transfers
WINDOW in_order AS (PARTITION BY sender_account_id ORDER BY txn_time NULLS LAST, txn_id)
QUALIFY amount < lag(amount) OVER in_order
