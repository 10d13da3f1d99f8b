WITH links AS (
    SELECT sender_account_id, receiver_account_id,
           count(*) AS txn_count, sum(amount)::DECIMAL(22, 2) AS total_amount
    FROM transfers
    GROUP BY ALL
), backwards (receiver_account_id, sender_account_id, return_count, return_amount) AS (FROM links)
SELECT * FROM links JOIN backwards USING (sender_account_id, receiver_account_id)
