SELECT txn_id, amount
FROM transfers
QUALIFY stddev_samp(amount) OVER () > 0
    AND amount - avg(amount) OVER () > 2 * stddev_samp(amount) OVER ()
