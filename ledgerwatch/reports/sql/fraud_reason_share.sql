SELECT reason, 100 * count(*) / sum(count(*)) OVER () AS fraud_percentage
FROM fraud_log
GROUP BY reason
