WITH verdicts AS (
    SELECT reason, count(*) AS flag_count,
           count(*) FILTER (case_status = 'Confirmed') AS confirmed,
           count(*) FILTER (case_status = 'Cleared') AS cleared,
           nullif(confirmed + cleared, 0) AS closed
    FROM fraud_log
    GROUP BY reason
)
SELECT reason, flag_count, confirmed, cleared,
       ((20000 * confirmed + closed) // (2 * closed) * 0.01)::DECIMAL(5, 2) AS confirmed_percentage
FROM verdicts
