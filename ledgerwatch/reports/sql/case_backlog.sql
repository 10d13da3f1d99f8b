WITH flags AS (
    SELECT fraud_id, fraud_time, timezone('UTC', fraud_time)::DATE AS raised_on
    FROM fraud_log
    WHERE fraud_time IS NOT NULL
), verdicts AS (
    SELECT DISTINCT *, timezone('UTC', verdict_time)::DATE AS given_on
    FROM case_verdicts SEMI JOIN flags USING (fraud_id)
    WHERE case_status IN ('Confirmed', 'Cleared', 'Pending')
), dates AS (
    SELECT raised_on AS case_date FROM flags UNION SELECT given_on FROM verdicts
), standing AS (
    SELECT case_date, flags.fraud_id, fraud_time, raised_on,
           coalesce(arg_max(case_status, (verdict_time, verdict_id)), 'Pending') AS status
    FROM dates
    JOIN flags ON raised_on <= case_date
    LEFT JOIN verdicts ON verdicts.fraud_id = flags.fraud_id AND given_on <= case_date
    GROUP BY ALL
)
SELECT case_date,
       count(*) FILTER (raised_on = case_date) AS raised_count,
       (SELECT count(*) FROM verdicts WHERE given_on = case_date) AS verdict_count,
       count(*) FILTER (status = 'Pending') AS pending_count,
       count(*) FILTER (status = 'Confirmed') AS confirmed_count,
       count(*) FILTER (status = 'Cleared') AS cleared_count,
       min(fraud_time) FILTER (status = 'Pending') AS oldest_pending
FROM dates LEFT JOIN standing USING (case_date)
GROUP BY case_date
