WITH marked AS (
    SELECT *, (SELECT count(*) FROM fraud_log WHERE fraud_log.txn_id = transfers.txn_id) AS flags,
           count(*) OVER (PARTITION BY sender_account_id, amount) AS repeats
    FROM transfers
), sent AS (
    SELECT sender_account_id AS account_id,
           count(*) AS transfers,
           count(DISTINCT receiver_account_id) AS receivers,
           sum(amount) AS debit,
           max(txn_time) AS last_txn,
           sum(flags) AS all_flags,
           sum(if(flags = 0, if(amount > 100000, 2, 1), if(amount > 100000, 5, 4) * flags)) AS risk,
           count(*) FILTER (amount < 100) AS small,
           max(repeats) AS most_repeats,
           bool_or(receiver_account_id IN (SELECT sender_account_id FROM marked WHERE flags > 0))
               AS pays_suspect
    FROM marked
    GROUP BY sender_account_id
), received AS (
    SELECT receiver_account_id AS account_id, sum(amount) AS credit FROM transfers GROUP BY ALL
)
SELECT account_id, name, balance, account_status,
       coalesce(transfers, 0) AS sent_count,
       coalesce(receivers, 0) AS receiver_count,
       coalesce(debit, 0)::DECIMAL(22, 2) AS total_debit,
       coalesce(credit, 0)::DECIMAL(22, 2) AS total_credit,
       last_txn,
       coalesce(all_flags, 0)::BIGINT AS flag_count,
       coalesce(risk, 0)::BIGINT AS risk_score,
       coalesce(small > 5, false) AS micro_sender,
       coalesce(most_repeats > 3, false) AS repeats_amount,
       coalesce(pays_suspect, false) AS pays_flagged
FROM accounts
LEFT JOIN app_users USING (user_id)
LEFT JOIN sent USING (account_id)
LEFT JOIN received USING (account_id)
