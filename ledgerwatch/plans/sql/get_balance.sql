SELECT DISTINCT sender_account_id AS account_id, balance, accounts.account_id IS NOT NULL AS found
FROM transfer_requests LEFT JOIN accounts ON accounts.account_id = sender_account_id
WHERE sender_account_id IS NOT NULL
