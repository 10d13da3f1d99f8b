SELECT sender_account_id, amount, count(*) AS txn_count
FROM transfers
GROUP BY ALL
HAVING txn_count > 1
