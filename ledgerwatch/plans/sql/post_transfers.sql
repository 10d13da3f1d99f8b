WITH limits (method_type, amount_limit) AS (VALUES
    ('UPI', 100000), ('CREDIT_CARD', 1000000), ('DEBIT_CARD', 1000000),
    ('NET_BANKING', 1800000), ('WALLET', 10000)
), offered AS (
    SELECT row_id, txn_id,
           CASE WHEN txn_id IS NULL OR sender_account_id IS NULL OR receiver_account_id IS NULL
                     OR payment_id IS NULL OR amount IS NULL THEN 'NULL_VALUE'
                WHEN length(txn_status) > 20 THEN 'TOO_LONG'
                WHEN txn_id IN (SELECT txn_id FROM transfers) THEN 'DUPLICATE_KEY'
           END AS defect,
           CASE WHEN sender.account_id IS NULL THEN 'UNKNOWN_SENDER'
                WHEN receiver.account_id IS NULL THEN 'UNKNOWN_RECEIVER'
                WHEN method_type IS NULL THEN 'UNKNOWN_METHOD'
           END AS orphaned,
           if(amount > amount_limit, 1, 0) + if(sender.account_status = 'BLOCKED', 1, 0)
               + if(payment_status = 'INACTIVE', 1, 0) AS flags
    FROM incoming_transfers
    LEFT JOIN accounts sender ON sender.account_id = sender_account_id
    LEFT JOIN accounts receiver ON receiver.account_id = receiver_account_id
    LEFT JOIN payment_methods USING (payment_id)
    LEFT JOIN limits USING (method_type)
), claimed AS (
    SELECT *, min(row_id) FILTER (defect IS NULL AND orphaned IS NULL)
                  OVER (PARTITION BY txn_id) AS winner
    FROM offered
)
SELECT row_id, txn_id,
       coalesce(defect, if(row_id > winner, 'DUPLICATE_KEY', NULL), orphaned, 'POSTED') AS outcome,
       if(row_id = winner, flags, NULL)::BIGINT AS flag_count
FROM claimed
