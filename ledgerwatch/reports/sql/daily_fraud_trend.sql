SELECT make_timestamp(epoch_us(fraud_time))::DATE AS fraud_date, count(*) AS fraud_count
FROM fraud_log
GROUP BY ALL
ORDER BY fraud_date NULLS LAST
