SELECT to_timestamp(floor(epoch(fraud_time) / 3600) * 3600) AS hour_start, reason,
       count(*) AS flag_count, sum(amount)::DECIMAL(22, 2) AS flagged_amount
FROM fraud_log JOIN transfers USING (txn_id)
WHERE fraud_time IS NOT NULL
GROUP BY ALL
