WITH RECURSIVE flagged AS (
    SELECT sender_account_id AS payer, receiver_account_id AS payee, amount
    FROM transfers SEMI JOIN fraud_log USING (txn_id)
    WHERE payer <> payee
), links AS (
    SELECT payer AS here, payee AS there FROM flagged UNION SELECT payee, payer FROM flagged
), lowest (account_id, ring_id) USING KEY (account_id) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(changed.ring_id)
    FROM lowest changed
    JOIN links ON here = changed.account_id
    JOIN recurring.lowest known ON known.account_id = there
    WHERE changed.ring_id < known.ring_id
    GROUP BY there
), paid AS (SELECT payer AS account_id, sum(amount) AS money FROM flagged GROUP BY ALL)
SELECT account_id, ring_id, count(*) OVER ring AS ring_size,
       (sum(money) OVER ring)::DECIMAL(22, 2) AS ring_amount
FROM lowest LEFT JOIN paid USING (account_id)
WINDOW ring AS (PARTITION BY ring_id)
