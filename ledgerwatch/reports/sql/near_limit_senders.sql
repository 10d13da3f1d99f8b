WITH limits (method_type, amount_limit) AS (VALUES
    ('UPI', 100000), ('CREDIT_CARD', 1000000), ('DEBIT_CARD', 1000000),
    ('NET_BANKING', 1800000), ('WALLET', 10000)
)
SELECT sender_account_id, method_type,
       count(*) AS txn_count, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM transfers JOIN payment_methods USING (payment_id) JOIN limits USING (method_type)
WHERE amount > 0.9 * amount_limit AND amount <= amount_limit
GROUP BY ALL
HAVING txn_count > 1
