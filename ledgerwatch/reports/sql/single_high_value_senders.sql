SELECT sender_account_id
FROM transfers
QUALIFY count(*) OVER (PARTITION BY sender_account_id) = 1 AND amount > 100000
