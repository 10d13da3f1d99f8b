WITH RECURSIVE links AS (
    SELECT sender_account_id AS account_id, receiver_account_id AS payee,
           sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY sender_account_id) AS share
    FROM transfers
    WHERE amount > 0 AND sender_account_id <> receiver_account_id
    GROUP BY sender_account_id, receiver_account_id
), bases AS (
    SELECT sender_account_id AS account_id, count(*) / sum(count(*)) OVER () AS base
    FROM fraud_log JOIN transfers USING (txn_id)
    GROUP BY sender_account_id
), spread (step, account_id, risk) AS (
    SELECT 0, account_id, base FROM bases
    UNION ALL
    SELECT step + 1, account_id, sum(risk)
    FROM (
        SELECT step, payee AS account_id, 0.85 * risk * share AS risk
        FROM spread JOIN links USING (account_id)
        UNION ALL
        SELECT (SELECT max(step) FROM spread), account_id, base * (0.15 + 0.85 * (
            SELECT coalesce(sum(risk), 0) FROM spread ANTI JOIN links USING (account_id)
        ))
        FROM bases
    )
    WHERE step < 10
    GROUP BY ALL
), active AS (
    SELECT DISTINCT unnest([sender_account_id, receiver_account_id]) AS account_id FROM transfers
)
SELECT account_id, coalesce(risk, 0) AS risk
FROM active LEFT JOIN (FROM spread WHERE step = 10) USING (account_id)
