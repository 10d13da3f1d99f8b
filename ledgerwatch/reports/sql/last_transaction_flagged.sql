WITH latest AS (
    SELECT sender_account_id, last(txn_id ORDER BY txn_time NULLS LAST, txn_id) AS txn_id
    FROM transfers
    GROUP BY ALL
)
SELECT sender_account_id FROM latest SEMI JOIN fraud_log USING (txn_id)
