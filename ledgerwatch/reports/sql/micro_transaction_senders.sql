SELECT sender_account_id FROM transfers GROUP BY ALL HAVING count(*) FILTER (amount < 100) > 5
