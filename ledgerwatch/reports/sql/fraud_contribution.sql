WITH owners AS (
    SELECT account_id AS sender_account_id, name FROM accounts JOIN app_users USING (user_id)
), in_cents AS (
    SELECT name, sum(amount)::DECIMAL(22, 2) AS fraud_amt,
           (sum(amount) * 100)::HUGEINT AS part,
           (SELECT sum(amount) * 100 FROM transfers)::HUGEINT AS whole
    FROM fraud_log JOIN transfers USING (txn_id) JOIN owners USING (sender_account_id)
    GROUP BY name
)
SELECT name, fraud_amt,
       (sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0))
        * 0.01)::DECIMAL(22, 2) AS percentage
FROM in_cents
