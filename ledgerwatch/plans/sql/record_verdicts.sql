WITH latest AS (
    SELECT fraud_id, case_status AS verdict, verdict_time
    FROM case_verdicts
    WHERE case_status IN ('Confirmed', 'Cleared', 'Pending')
    QUALIFY row_number() OVER (PARTITION BY fraud_id
                               ORDER BY verdict_time DESC, verdict_id DESC) = 1
), judged AS (
    SELECT fraud_id, txn_id, coalesce(verdict, case_status) AS status, verdict_time,
           sender_account_id, account_status AS stored_status
    FROM fraud_log
    LEFT JOIN latest USING (fraud_id)
    LEFT JOIN transfers USING (txn_id)
    LEFT JOIN accounts ON account_id = sender_account_id
), decided AS (
    SELECT *, stored_status IS NOT DISTINCT FROM 'BLOCKED'
              AND bool_and(status IS NOT DISTINCT FROM 'Cleared')
                      OVER (PARTITION BY sender_account_id) AS unblocked
    FROM judged
)
SELECT fraud_id, txn_id, status AS case_status, verdict_time, sender_account_id,
       if(unblocked, 'ACTIVE', stored_status) AS account_status, unblocked
FROM decided
