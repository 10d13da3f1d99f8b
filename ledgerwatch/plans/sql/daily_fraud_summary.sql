WITH marked AS (
    SELECT *, make_timestamp(epoch_us(txn_time))::DATE AS txn_date,
           (SELECT count(*) FROM fraud_log WHERE fraud_log.txn_id = transfers.txn_id) AS flags
    FROM transfers JOIN payment_methods USING (payment_id)
)
SELECT txn_date, method_type,
       count(*) AS txn_count,
       sum(amount)::DECIMAL(22, 2) AS total_amount,
       count(DISTINCT sender_account_id) AS sender_count,
       count(*) FILTER (flags > 0) AS flagged_count,
       sum(if(flags > 0, amount, 0))::DECIMAL(22, 2) AS flagged_amount,
       sum(flags)::BIGINT AS flag_count
FROM marked
GROUP BY txn_date, ROLLUP (method_type)
