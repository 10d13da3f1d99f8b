WITH pairs AS (SELECT DISTINCT sender_account_id, receiver_account_id FROM transfers)
SELECT sender_account_id FROM pairs GROUP BY ALL HAVING count(*) > 5
