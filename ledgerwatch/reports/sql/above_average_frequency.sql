SELECT sender_account_id
FROM transfers
GROUP BY sender_account_id
QUALIFY count(*) > avg(count(*)) OVER ()
