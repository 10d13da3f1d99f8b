SELECT sender_account_id, count(fraud_id) AS frauds
FROM fraud_log JOIN transfers USING (txn_id)
WHERE txn_time >= TIMESTAMPTZ '2025-03-31 00:00:00+00'
GROUP BY ALL
HAVING frauds > 2
