WITH RECURSIVE moves AS (
    SELECT *, (txn_id IN (SELECT txn_id FROM fraud_log))::BIGINT AS flagged
    FROM transfers
    WHERE txn_time IS NOT NULL AND amount > 0 AND sender_account_id <> receiver_account_id
), relays AS (
    SELECT paid.txn_id, received.txn_id AS source_txn_id, paid.receiver_account_id, paid.flagged
    FROM moves paid
    JOIN moves received ON received.receiver_account_id = paid.sender_account_id
    WHERE epoch_us(paid.txn_time) - epoch_us(received.txn_time) BETWEEN 1 AND 3599999999
      AND paid.amount <= received.amount AND paid.amount > 0.9 * received.amount
    QUALIFY row_number() OVER (
        PARTITION BY paid.txn_id ORDER BY received.txn_time DESC, received.txn_id DESC) = 1
), chains AS (
    SELECT txn_id, txn_id AS origin_txn_id, sender_account_id AS origin_account_id,
           1::BIGINT AS chain_length, flagged AS flagged_count
    FROM moves ANTI JOIN relays USING (txn_id)
    UNION ALL
    SELECT relays.txn_id, origin_txn_id, origin_account_id, chain_length + 1, flagged_count + flagged
    FROM chains JOIN relays ON source_txn_id = chains.txn_id
)
SELECT txn_id, source_txn_id, origin_txn_id, origin_account_id, chain_length, flagged_count,
       receiver_account_id = origin_account_id AS back_at_origin
FROM relays JOIN chains USING (txn_id)
