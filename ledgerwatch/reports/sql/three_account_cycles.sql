WITH links AS (
    SELECT sender_account_id AS payer, receiver_account_id AS payee,
           count(*) AS n, sum(amount) AS money
    FROM transfers
    WHERE payer <> payee
    GROUP BY ALL
)
SELECT a.payer AS account_a, b.payer AS account_b, c.payer AS account_c,
       a.n + b.n + c.n AS txn_count,
       (a.money + b.money + c.money)::DECIMAL(22, 2) AS total_amount
FROM links a
JOIN links b ON b.payer = a.payee
JOIN links c ON c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
