WITH statuses AS (
    SELECT account_id, NULL AS valid_from, account_status FROM accounts
    UNION ALL
    SELECT account_id, change_time, arg_max(account_status, change_id)
    FROM account_changes SEMI JOIN accounts USING (account_id)
    WHERE coalesce(balance, 0) >= 0 AND length(account_status) BETWEEN 1 AND 20
    GROUP BY ALL
), starts AS (
    FROM statuses
    QUALIFY valid_from IS NULL OR account_status IS DISTINCT FROM
            lag(account_status) OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT account_id, row_number() OVER in_time AS version, account_status, valid_from,
           lead(valid_from) OVER in_time AS valid_to
    FROM starts
    WINDOW in_time AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
), posted AS (
    FROM incoming_transfers
    WHERE txn_id IS NOT NULL AND amount IS NOT NULL AND coalesce(length(txn_status), 0) <= 20
      AND txn_id NOT IN (SELECT txn_id FROM transfers)
      AND sender_account_id IN (SELECT account_id FROM accounts)
      AND receiver_account_id IN (SELECT account_id FROM accounts)
      AND payment_id IN (SELECT payment_id FROM payment_methods)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY txn_id)
)
SELECT periods.*, count(txn_id) AS sent_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS sent_amount
FROM periods
LEFT JOIN posted ON sender_account_id = account_id
                AND txn_time >= coalesce(valid_from, '-infinity')
                AND txn_time < coalesce(valid_to, 'infinity')
GROUP BY ALL
