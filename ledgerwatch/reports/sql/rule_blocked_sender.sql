SELECT txn_id, 'Blocked account used' AS reason
FROM transfers JOIN accounts ON account_id = sender_account_id
WHERE account_status = 'BLOCKED'
