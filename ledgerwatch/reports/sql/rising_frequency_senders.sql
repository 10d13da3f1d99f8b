WITH aged AS (
    SELECT sender_account_id,
           ceil((epoch(TIMESTAMP '2025-04-01') - epoch(txn_time)) / (7 * 86400)) AS weeks_ago
    FROM transfers
)
SELECT sender_account_id,
       count(*) FILTER (weeks_ago = 3) AS first_count,
       count(*) FILTER (weeks_ago = 2) AS second_count,
       count(*) FILTER (weeks_ago = 1) AS third_count
FROM aged
GROUP BY ALL
HAVING first_count < second_count AND second_count < third_count
