SELECT sender_account_id, min(txn_time) AS first_txn, max(txn_time) AS last_txn
FROM transfers
GROUP BY ALL
