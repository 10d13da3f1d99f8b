WITH payments AS (
    SELECT *, epoch(txn_time) AS second
    FROM transfers
    WHERE amount > 0 AND sender_account_id <> receiver_account_id
)
SELECT paid.txn_id, paid.sender_account_id, paid.receiver_account_id, paid.amount,
       back.txn_id AS return_txn_id, back.amount AS return_amount,
       (back.second - paid.second)::BIGINT AS gap_seconds
FROM payments paid
JOIN payments back
  ON back.sender_account_id = paid.receiver_account_id
 AND back.receiver_account_id = paid.sender_account_id
 AND back.second > paid.second AND back.second <= paid.second + 86400
QUALIFY row_number() OVER (PARTITION BY paid.txn_id ORDER BY back.second, back.txn_id) = 1
