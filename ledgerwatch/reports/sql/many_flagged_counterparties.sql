WITH suspects AS (SELECT sender_account_id AS suspect FROM fraud_log JOIN transfers USING (txn_id))
SELECT sender_account_id,
       count(DISTINCT receiver_account_id) AS suspect_count,
       sum(amount)::DECIMAL(22, 2) AS total_paid
FROM transfers SEMI JOIN suspects ON receiver_account_id = suspect
WHERE sender_account_id <> receiver_account_id
GROUP BY ALL
HAVING suspect_count > 2
