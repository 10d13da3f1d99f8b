SELECT hour(make_timestamp(epoch_us(txn_time)))::INTEGER AS hr, count(*) AS txn_count
FROM transfers
GROUP BY ALL
ORDER BY txn_count DESC, hr NULLS LAST
LIMIT 1
