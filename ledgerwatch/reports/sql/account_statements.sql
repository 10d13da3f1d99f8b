WITH movements AS (
    SELECT sender_account_id AS account_id, txn_id, 'DEBIT' AS side, txn_time,
           -amount AS signed_amount
    FROM transfers
    UNION ALL
    SELECT receiver_account_id, txn_id, 'CREDIT', txn_time, amount FROM transfers
)
SELECT movements.*,
       (balance - coalesce(sum(signed_amount) OVER later, 0))::DECIMAL(22, 2) AS balance_after
FROM movements LEFT JOIN accounts USING (account_id)
WINDOW later AS (
    PARTITION BY account_id ORDER BY txn_id, side DESC
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
