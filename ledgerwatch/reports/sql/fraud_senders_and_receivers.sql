WITH flagged AS (FROM transfers SEMI JOIN fraud_log USING (txn_id))
SELECT sender_account_id FROM flagged INTERSECT SELECT receiver_account_id FROM flagged
