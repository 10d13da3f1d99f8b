WITH sent AS (
    SELECT sender_account_id AS account_id, sum(amount) AS money, count(*) AS transfers,
           max(txn_time) AS last_txn
    FROM transfers
    GROUP BY ALL
), received AS (
    SELECT receiver_account_id AS account_id, sum(amount) AS money FROM transfers GROUP BY ALL
)
SELECT account_id,
       coalesce(sent.money, 0)::DECIMAL(22, 2) AS total_debit,
       coalesce(received.money, 0)::DECIMAL(22, 2) AS total_credit,
       (total_debit - total_credit)::DECIMAL(22, 2) AS net_outflow,
       coalesce(transfers, 0) AS sent_count,
       last_txn
FROM sent FULL JOIN received USING (account_id)
