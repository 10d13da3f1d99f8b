SELECT sender_account_id FROM transfers GROUP BY ALL HAVING bool_and(amount > 50000)
