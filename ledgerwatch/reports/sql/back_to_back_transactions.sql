WITH pauses AS (
    SELECT *, epoch(txn_time) - epoch(lag(txn_time) OVER in_order) AS seconds
    FROM transfers
    WHERE txn_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY sender_account_id ORDER BY txn_time, txn_id)
)
SELECT txn_id, sender_account_id, txn_time, seconds / 86400 AS gap FROM pauses WHERE seconds < 3600
