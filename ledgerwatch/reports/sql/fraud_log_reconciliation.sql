WITH limits (method_type, amount_limit, reason) AS (VALUES
    ('UPI', 100000, 'UPI > 1 Lakh'),
    ('CREDIT_CARD', 1000000, 'Card > 10 Lakh'),
    ('DEBIT_CARD', 1000000, 'Card > 10 Lakh'),
    ('NET_BANKING', 1800000, 'Net Banking > 18 Lakh'),
    ('WALLET', 10000, 'Wallet > 10K')
), due AS (
    SELECT txn_id, reason, true AS is_due
    FROM transfers JOIN payment_methods USING (payment_id) JOIN limits USING (method_type)
    WHERE amount > amount_limit
), logged AS (
    SELECT txn_id, reason, count(*) AS entries
    FROM fraud_log SEMI JOIN limits USING (reason)
    GROUP BY ALL
)
SELECT txn_id, reason, coalesce(entries, 0) AS logged_count,
       CASE WHEN is_due IS NULL THEN 'UNFOUNDED'
            WHEN entries IS NULL THEN 'MISSING'
            ELSE 'REPEATED' END AS finding
FROM due FULL JOIN logged USING (txn_id, reason)
WHERE is_due IS NULL OR entries IS DISTINCT FROM 1
