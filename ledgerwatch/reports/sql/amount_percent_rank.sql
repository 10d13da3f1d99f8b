SELECT txn_id, amount, percent_rank() OVER (ORDER BY amount) AS pr FROM transfers
