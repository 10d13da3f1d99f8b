WITH limits (method_type, amount_limit, reason) AS (VALUES
    ('UPI', 100000, 'UPI > 1 Lakh'),
    ('CREDIT_CARD', 1000000, 'Card > 10 Lakh'),
    ('DEBIT_CARD', 1000000, 'Card > 10 Lakh'),
    ('NET_BANKING', 1800000, 'Net Banking > 18 Lakh'),
    ('WALLET', 10000, 'Wallet > 10K')
)
SELECT (SELECT coalesce(max(fraud_id), 0) FROM fraud_log)
           + row_number() OVER (ORDER BY txn_id) AS fraud_id,
       txn_id, reason, txn_time AS fraud_time, 'Pending' AS case_status
FROM transfers
JOIN payment_methods USING (payment_id)
JOIN limits USING (method_type)
ANTI JOIN fraud_log USING (txn_id, reason)
WHERE amount > amount_limit
