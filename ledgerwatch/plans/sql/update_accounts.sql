WITH applied AS (
    SELECT account_id,
           last(balance ORDER BY change_time, change_id) FILTER (balance IS NOT NULL)
               AS new_balance,
           last(account_status ORDER BY change_time, change_id) FILTER (account_status <> '')
               AS new_status,
           count(DISTINCT change_id) AS changes
    FROM account_changes
    WHERE coalesce(balance, 0) >= 0 AND coalesce(length(account_status), 0) <= 20
    GROUP BY ALL
)
SELECT account_id, user_id,
       coalesce(new_balance, balance) AS balance,
       coalesce(new_status, account_status) AS account_status,
       coalesce(changes, 0) AS changes_applied
FROM accounts LEFT JOIN applied USING (account_id)
