WITH users_offered AS (
    SELECT row_id, user_id AS row_key,
           CASE WHEN user_id IS NULL THEN 'NULL_VALUE'
                WHEN length(name) > 50 OR length(email) > 100 OR length(mobile) > 15 THEN 'TOO_LONG'
                WHEN user_id IN (SELECT user_id FROM app_users) THEN 'DUPLICATE_KEY'
           END AS defect
    FROM incoming_users
), owners AS (
    SELECT user_id FROM app_users UNION SELECT row_key FROM users_offered WHERE defect IS NULL
), offered AS (
    SELECT 'app_users' AS table_name, *, false AS orphaned, NULL::VARCHAR AS status
    FROM users_offered
    UNION ALL
    SELECT 'accounts', row_id, account_id,
           CASE WHEN account_id IS NULL THEN 'NULL_VALUE'
                WHEN length(account_status) > 20 AND NOT status_omitted THEN 'TOO_LONG'
                WHEN balance < 0 THEN 'NEGATIVE_BALANCE'
                WHEN account_id IN (SELECT account_id FROM accounts) THEN 'DUPLICATE_KEY'
           END,
           user_id IS NOT NULL AND user_id NOT IN (FROM owners),
           if(status_omitted, 'ACTIVE', nullif(account_status, ''))
    FROM incoming_accounts
    UNION ALL
    SELECT 'payment_methods', row_id, payment_id,
           CASE WHEN payment_id IS NULL OR user_id IS NULL OR coalesce(method_type, '') = ''
                    THEN 'NULL_VALUE'
                WHEN length(method_type) > 20 OR length(payment_status) > 20 THEN 'TOO_LONG'
                WHEN payment_id IN (SELECT payment_id FROM payment_methods) THEN 'DUPLICATE_KEY'
           END,
           user_id NOT IN (FROM owners),
           nullif(payment_status, '')
    FROM incoming_methods
), claimed AS (
    SELECT *, min(row_id) FILTER (defect IS NULL AND NOT orphaned)
                  OVER (PARTITION BY table_name, row_key) AS winner
    FROM offered
)
SELECT table_name, row_id, row_key,
       CASE WHEN defect IS NOT NULL THEN defect
            WHEN row_id > winner THEN 'DUPLICATE_KEY'
            WHEN orphaned THEN 'UNKNOWN_USER'
            ELSE 'LOADED' END AS outcome,
       if(row_id = winner, status, NULL) AS stored_status
FROM claimed
