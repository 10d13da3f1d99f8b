SELECT if(isodow(make_timestamp(epoch_us(txn_time))) >= 6, 'WEEKEND', 'WEEKDAY') AS day_type,
       count(*) AS txn_count
FROM transfers
GROUP BY ALL
