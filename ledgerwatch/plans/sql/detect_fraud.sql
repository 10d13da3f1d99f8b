WITH screened AS (
    SELECT txn_id, txn_time, [
        if(method_type = 'UPI' AND amount > 100000, 'UPI > 1 Lakh', NULL),
        if(method_type IN ('CREDIT_CARD', 'DEBIT_CARD') AND amount > 1000000,
           'Card > 10 Lakh', NULL),
        if(method_type = 'NET_BANKING' AND amount > 1800000, 'Net Banking > 18 Lakh', NULL),
        if(method_type = 'WALLET' AND amount > 10000, 'Wallet > 10K', NULL),
        if(account_status = 'BLOCKED', 'Blocked account used', NULL),
        if(payment_status = 'INACTIVE', 'Inactive payment method', NULL)
    ] AS reasons
    FROM incoming_transfers
    JOIN accounts ON account_id = sender_account_id
    JOIN payment_methods USING (payment_id)
    WHERE txn_id IS NOT NULL AND amount IS NOT NULL AND coalesce(length(txn_status), 0) <= 20
      AND receiver_account_id IN (SELECT account_id FROM accounts)
      AND txn_id NOT IN (SELECT txn_id FROM transfers)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY txn_id)
), fired AS (
    SELECT txn_id, txn_time, unnest(reasons) AS reason, generate_subscripts(reasons, 1) AS rule
    FROM screened
)
SELECT (SELECT coalesce(max(fraud_id), 0) FROM fraud_log)
           + row_number() OVER (ORDER BY txn_id, rule) AS fraud_id,
       txn_id, reason, txn_time AS fraud_time, 'Pending' AS case_status
FROM fired
WHERE reason IS NOT NULL
