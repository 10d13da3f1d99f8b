SELECT *
FROM transfers
WINDOW own AS (PARTITION BY sender_account_id)
QUALIFY amount * count(*) OVER own > sum(amount) OVER own
