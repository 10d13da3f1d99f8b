WITH sending AS (FROM accounts SEMI JOIN transfers ON account_id = sender_account_id)
SELECT name FROM app_users ANTI JOIN sending USING (user_id)
