SELECT transfers.*, method_type, (row_number() OVER largest_first)::INTEGER AS rn
FROM transfers JOIN payment_methods USING (payment_id)
WINDOW largest_first AS (PARTITION BY method_type ORDER BY amount DESC, txn_id)
QUALIFY rn <= 3
