WITH RECURSIVE reached (account_id, hops, nearest_suspect) USING KEY (account_id) AS (
    SELECT DISTINCT sender_account_id, 0, sender_account_id
    FROM transfers SEMI JOIN fraud_log USING (txn_id)
    UNION ALL
    SELECT sender_account_id, min(frontier.hops) + 1, min(frontier.nearest_suspect)
    FROM reached frontier
    JOIN transfers ON receiver_account_id = frontier.account_id
    ANTI JOIN recurring.reached known ON known.account_id = sender_account_id
    GROUP BY sender_account_id
)
SELECT account_id, hops, nearest_suspect FROM accounts LEFT JOIN reached USING (account_id)
