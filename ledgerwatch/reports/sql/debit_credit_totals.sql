WITH sent AS (SELECT sender_account_id AS acc, sum(amount) AS money FROM transfers GROUP BY ALL),
received AS (SELECT receiver_account_id AS acc, sum(amount) AS money FROM transfers GROUP BY ALL)
SELECT acc,
       coalesce(sent.money, 0)::DECIMAL(22, 2) AS total_debit,
       coalesce(received.money, 0)::DECIMAL(22, 2) AS total_credit
FROM sent FULL JOIN received USING (acc)
