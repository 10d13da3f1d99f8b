SELECT txn_id, amount, avg(amount) OVER last_three AS rolling_avg
FROM transfers
WINDOW last_three AS (ORDER BY txn_time NULLS LAST, txn_id ROWS 2 PRECEDING)
