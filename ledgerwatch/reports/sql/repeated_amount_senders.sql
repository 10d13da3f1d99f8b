SELECT sender_account_id, amount FROM transfers GROUP BY ALL HAVING count(*) > 3
