WITH suspects AS (SELECT sender_account_id AS suspect FROM fraud_log JOIN transfers USING (txn_id))
SELECT DISTINCT sender_account_id FROM transfers SEMI JOIN suspects ON receiver_account_id = suspect
