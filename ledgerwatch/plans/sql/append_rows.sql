WITH posted AS (
    SELECT txn_id, txn_time, amount,
           (amount > CASE method_type WHEN 'UPI' THEN 100000 WHEN 'CREDIT_CARD' THEN 1000000
                          WHEN 'DEBIT_CARD' THEN 1000000 WHEN 'NET_BANKING' THEN 1800000
                          WHEN 'WALLET' THEN 10000 END IS TRUE)::INT
           + (account_status = 'BLOCKED' IS TRUE)::INT
           + (payment_status = 'INACTIVE' IS TRUE)::INT AS flags
    FROM incoming_transfers
    JOIN accounts ON account_id = sender_account_id
    JOIN payment_methods USING (payment_id)
    WHERE txn_id IS NOT NULL AND amount IS NOT NULL AND coalesce(length(txn_status), 0) <= 20
      AND receiver_account_id IN (SELECT account_id FROM accounts)
      AND txn_id NOT IN (SELECT txn_id FROM transfers)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY txn_id)
), stored (table_name, id, moment, amount, pending, added) AS (
    SELECT 'transfers', txn_id, txn_time, amount, NULL, 0 FROM transfers
    UNION ALL
    SELECT 'transfers', txn_id, txn_time, amount, NULL, 1 FROM posted
    UNION ALL
    SELECT 'fraud_log', fraud_id, fraud_time, NULL, (case_status = 'Pending' IS TRUE)::INT, 0
    FROM fraud_log
    UNION ALL
    SELECT 'fraud_log',
           (SELECT coalesce(max(fraud_id), 0) FROM fraud_log) + row_number() OVER (ORDER BY txn_id),
           txn_time, NULL, 1, 1
    FROM posted, range(flags)
)
SELECT table_name, make_timestamp(epoch_us(moment))::DATE AS ledger_date, count(*) AS row_count,
       sum(added)::BIGINT AS added_rows, max(id) AS highest_id,
       sum(amount)::DECIMAL(22, 2) AS total_amount, sum(pending)::BIGINT AS pending_count
FROM stored
GROUP BY ALL
