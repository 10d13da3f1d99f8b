SELECT *, 1 AS bucket
FROM transfers
QUALIFY row_number() OVER (ORDER BY amount DESC, txn_id) <= ceil(count(*) OVER () / 20)
