WITH RECURSIVE contacts AS (
    SELECT user_id, 'email' AS kind,
           translate(regexp_replace(email, '^ +| +$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM app_users
    UNION ALL
    SELECT user_id, 'mobile', regexp_replace(mobile, '[^0-9]', '', 'g') FROM app_users
), links AS (
    SELECT one.user_id AS here, other.user_id AS there
    FROM contacts one JOIN contacts other USING (kind, contact)
    WHERE contact <> '' AND here <> there
), lowest (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(changed.group_id)
    FROM lowest changed
    JOIN links ON here = changed.user_id
    JOIN recurring.lowest known ON known.user_id = there
    WHERE changed.group_id < known.group_id
    GROUP BY there
), members AS (
    SELECT *,
           (SELECT count(*)
            FROM fraud_log JOIN transfers USING (txn_id)
            JOIN accounts ON account_id = sender_account_id
            WHERE accounts.user_id = lowest.user_id) AS flags
    FROM lowest
)
SELECT user_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(flags) OVER (PARTITION BY group_id))::BIGINT AS group_flags,
       EXISTS (FROM members other JOIN accounts USING (user_id)
               WHERE other.group_id = members.group_id AND other.user_id <> members.user_id
                 AND account_status = 'BLOCKED') AS linked_to_blocked
FROM members
