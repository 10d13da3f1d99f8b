WITH limits (method_type, base) AS (VALUES
    ('UPI', 100000), ('CREDIT_CARD', 1000000), ('DEBIT_CARD', 1000000),
    ('NET_BANKING', 1800000), ('WALLET', 10000)
), trials AS (
    SELECT method_type, limit_percent, (base * limit_percent // 100)::DECIMAL(12, 2) AS amount_limit
    FROM (SELECT *, unnest([50, 75, 100, 150, 200]) AS limit_percent FROM limits)
), caught AS (
    SELECT method_type, limit_percent, sender_account_id, count(*) AS n, sum(amount) AS money
    FROM transfers JOIN payment_methods USING (payment_id) JOIN trials USING (method_type)
    WHERE amount > amount_limit
    GROUP BY ALL
)
SELECT method_type, limit_percent, amount_limit,
       coalesce(sum(n), 0)::BIGINT AS txn_count,
       coalesce(sum(money), 0)::DECIMAL(22, 2) AS total_amount,
       count(n) AS sender_count,
       count(*) FILTER (n > 1) AS repeat_senders
FROM trials LEFT JOIN caught USING (method_type, limit_percent)
GROUP BY ALL
