WITH backwards (receiver_account_id, sender_account_id) AS (
    SELECT sender_account_id, receiver_account_id FROM transfers
)
SELECT sender_account_id, receiver_account_id
FROM transfers JOIN backwards USING (sender_account_id, receiver_account_id)
