SELECT sender_account_id,
       count(*) FILTER (txn_time > TIMESTAMPTZ '2025-03-30 00:00:00+00') AS txn_count
FROM transfers
GROUP BY ALL
HAVING txn_count > 3
