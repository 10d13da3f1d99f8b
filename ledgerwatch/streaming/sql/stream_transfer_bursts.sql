WITH spaced AS (
    SELECT *, epoch(txn_time) - epoch(lag(txn_time) OVER in_order) >= 3600 AS starts_anew
    FROM transfers
    WHERE txn_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY sender_account_id ORDER BY txn_time, txn_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew)
                  OVER (PARTITION BY sender_account_id ORDER BY txn_time, txn_id) AS run
    FROM spaced
)
SELECT sender_account_id, min(txn_time) AS burst_start, max(txn_time) AS burst_end,
       count(*) AS txn_count, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM numbered
GROUP BY sender_account_id, run
HAVING txn_count >= 2
