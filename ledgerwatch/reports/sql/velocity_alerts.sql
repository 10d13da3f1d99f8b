WITH flags AS (SELECT txn_id, count(*) AS n FROM fraud_log GROUP BY ALL)
SELECT txn_id, sender_account_id, txn_time,
       count(*) OVER (own RANGE 172799999999 PRECEDING) AS txn_count,
       coalesce(sum(n) OVER (own RANGE 86400000000 PRECEDING), 0)::BIGINT AS flag_count
FROM transfers LEFT JOIN flags USING (txn_id)
WHERE txn_time IS NOT NULL
WINDOW own AS (PARTITION BY sender_account_id ORDER BY epoch_us(txn_time))
QUALIFY txn_count > 3 OR flag_count > 2
