SELECT txn_id, sender_account_id, receiver_account_id, amount, txn_time
FROM transfers JOIN accounts ON account_id = receiver_account_id
WHERE account_status = 'BLOCKED'
