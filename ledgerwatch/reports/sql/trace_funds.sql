WITH moves AS (
    SELECT txn_id, abs(amount) AS money,
           if(amount > 0, sender_account_id, receiver_account_id) AS payer,
           if(amount > 0, receiver_account_id, sender_account_id) AS payee
    FROM transfers
    WHERE amount <> 0 AND sender_account_id <> receiver_account_id
), running AS (
    SELECT *, sum(spent) OVER (PARTITION BY account_id ORDER BY txn_id) AS shortfall
    FROM (SELECT payer AS account_id, txn_id, money AS spent FROM moves
          UNION ALL SELECT payee, txn_id, -money FROM moves)
), sources AS (
    SELECT account_id, NULL AS txn_id,
           greatest(coalesce(any_value(balance) + sum(spent), 0), max(shortfall), 0) AS money
    FROM running LEFT JOIN accounts USING (account_id)
    GROUP BY account_id
    UNION ALL
    SELECT payee, txn_id, money FROM moves
), receipts AS (
    SELECT *, sum(money) OVER (PARTITION BY account_id ORDER BY txn_id NULLS FIRST) AS up_to
    FROM sources
), payments AS (
    SELECT *, sum(money) OVER (PARTITION BY payer ORDER BY txn_id) AS up_to FROM moves
)
SELECT p.txn_id, r.txn_id AS source_txn_id, payer AS payer_account_id, payee AS payee_account_id,
       (least(p.up_to, r.up_to) - greatest(p.up_to - p.money, r.up_to - r.money))::DECIMAL(12, 2)
           AS funded_amount,
       EXISTS (FROM fraud_log WHERE fraud_log.txn_id = r.txn_id) AS source_flagged
FROM payments p
JOIN receipts r ON account_id = payer AND r.money > 0
               AND r.up_to > p.up_to - p.money AND p.up_to > r.up_to - r.money
