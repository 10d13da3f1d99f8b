SELECT txn_id, sender_account_id, amount, txn_time, count(*) OVER past_hour AS repeat_count
FROM transfers
WHERE txn_time IS NOT NULL
WINDOW past_hour AS (
    PARTITION BY sender_account_id, amount ORDER BY epoch_us(txn_time) RANGE 3599999999 PRECEDING
)
QUALIFY repeat_count > 3
