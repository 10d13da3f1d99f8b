SELECT account_id
FROM accounts
WHERE balance = 0
  AND (SELECT sum(amount) FROM transfers WHERE sender_account_id = account_id) > 100000
