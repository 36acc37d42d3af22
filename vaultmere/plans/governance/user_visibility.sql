-- uses: group_membership_closure, customer_360
WITH held AS (
    SELECT
        user_email,
        if(table_schema IS NULL, '', concat_ws('.', '', table_schema, table_name)) AS object,
        unnest(if(
            privilege_type = 'ALL PRIVILEGES',
            ['USE CATALOG', 'USE SCHEMA', 'SELECT'],
            [privilege_type]
        )) AS privilege
    FROM group_membership_closure
    JOIN catalog_grants ON grantee IN (user_email, group_name) AND table_catalog = 'corebank'
),
readers AS (
    SELECT user_email FROM held WHERE privilege = 'USE CATALOG' AND object = ''
    INTERSECT
    SELECT user_email FROM held WHERE privilege = 'USE SCHEMA' AND object IN ('', '.gold')
    INTERSECT
    SELECT user_email FROM held
    WHERE privilege = 'SELECT' AND object IN ('', '.gold', '.gold.customer_360')
),
users AS (
    SELECT
        user_email,
        user_email IN (FROM readers) AS can_read,
        bool_or(group_name IN ('compliance_officers', 'data_engineers', 'admins'))
            AS sees_clear_pii,
        bool_or(group_name = 'fraud_investigators') AS row_filtered
    FROM group_membership_closure
    GROUP BY user_email
)
SELECT *, (
    SELECT count(*) FROM customer_360 WHERE can_read AND if(row_filtered, flagged_txn_count, 1) > 0
) AS visible_rows
FROM users
