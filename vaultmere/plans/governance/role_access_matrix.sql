-- uses: role_grants_apply
WITH RECURSIVE roles (role, sees_clear) AS (
    VALUES ('data_engineers', true), ('compliance_officers', true), ('admins', true),
        ('analysts', false), ('fraud_investigators', false)
),
grantees (role, grantee) AS (
    SELECT role, role FROM roles
    UNION
    SELECT role, group_name
    FROM grantees
    JOIN group_members ON member_type = 'GROUP' AND member_name = grantee
),
tables AS (
    SELECT
        schema_name,
        table_name,
        count(tag_name) AS pii_column_count,
        count(tag_name) FILTER (mask_name IS NULL) AS unmasked_count
    FROM catalog_columns
    LEFT JOIN (FROM catalog_tags WHERE tag_name = 'pii_category')
        USING (catalog_name, schema_name, table_name, column_name)
    WHERE catalog_name = 'corebank'
    GROUP BY ALL
),
held AS (
    SELECT 'can' AS side, role, catalog_grants.* FROM catalog_grants JOIN grantees USING (grantee)
    UNION ALL
    SELECT 'should', grantee, * EXCLUDE (outcome)
    FROM role_grants_apply
    WHERE outcome IN ('added', 'confirmed')
),
readable AS (
    SELECT side, role, schema_name, tables.table_name
    FROM tables
    JOIN held ON table_catalog = 'corebank' AND (
        table_schema IS NULL
        OR table_schema = schema_name AND coalesce(held.table_name = tables.table_name, true)
    )
    GROUP BY ALL
    HAVING bool_or(privilege_type IN ('SELECT', 'ALL PRIVILEGES'))
        AND bool_or(privilege_type IN ('USE CATALOG', 'ALL PRIVILEGES') AND table_schema IS NULL)
        AND bool_or(
            privilege_type IN ('USE SCHEMA', 'ALL PRIVILEGES')
            AND table_schema || held.table_name IS NULL
        )
)
SELECT
    role,
    schema_name,
    table_name,
    can.side IS NOT NULL AS can_read,
    should.side IS NOT NULL AS should_read,
    pii_column_count,
    if(can_read, if(sees_clear, pii_column_count, unmasked_count), 0) AS clear_pii_count
FROM (SELECT *, unnest((SELECT list(role) FROM roles)) AS role FROM tables)
JOIN roles USING (role)
LEFT JOIN (FROM readable WHERE side = 'can') AS can USING (role, schema_name, table_name)
LEFT JOIN (FROM readable WHERE side = 'should') AS should USING (role, schema_name, table_name)
