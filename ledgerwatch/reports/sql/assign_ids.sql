SELECT txn_id, txn_time, row_number() OVER (ORDER BY txn_time NULLS LAST, txn_id) AS seq_id
FROM transfers
