WITH policy (grantee, privilege_type, table_schema, table_name) AS (
    SELECT
        unnest(['data_engineers', 'compliance_officers', 'analysts', 'fraud_investigators']),
        'USE CATALOG', NULL, NULL
    UNION ALL SELECT
        'data_engineers', 'ALL PRIVILEGES', unnest(['bronze', 'silver', 'gold', 'governance']), NULL
    UNION ALL SELECT
        'compliance_officers', 'USE SCHEMA', unnest(['silver', 'gold', 'governance']), NULL
    UNION ALL SELECT 'compliance_officers', 'SELECT', unnest(['silver', 'gold']), NULL
    UNION ALL SELECT unnest(['analysts', 'fraud_investigators']), 'USE SCHEMA', 'gold', NULL
    UNION ALL SELECT unnest(['analysts', 'fraud_investigators']), 'SELECT', 'gold', 'customer_360'
    UNION ALL SELECT
        unnest(['analysts', 'fraud_investigators']), 'SELECT', 'gold', 'monthly_transaction_summary'
    UNION ALL SELECT 'fraud_investigators', 'SELECT', 'gold', 'fraud_alerts'
),
wanted AS (
    SELECT grantee, privilege_type, 'corebank' AS table_catalog, table_schema, table_name
    FROM policy
)
SELECT *, 'added' AS outcome FROM (FROM wanted EXCEPT FROM catalog_grants)
UNION ALL SELECT *, 'confirmed' FROM (FROM wanted INTERSECT FROM catalog_grants)
UNION ALL SELECT
    *,
    if(table_catalog = 'corebank' AND grantee IN (SELECT grantee FROM policy), 'extra', 'unmanaged')
FROM (FROM catalog_grants EXCEPT FROM wanted)
