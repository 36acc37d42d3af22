-- uses: governance_apply, erased_accounts, monthly_transaction_summary, fraud_alerts, dq_results
WITH unmasked AS (
    SELECT 'bronze' AS layer, 'customers_raw' AS table_name, customer_id, ssn, email, phone
    FROM customers_raw
    UNION ALL SELECT 'silver', 'customers', customer_id, ssn, email, phone FROM silver_customers
    UNION ALL BY NAME (
        SELECT 'bronze' AS layer, 'accounts_raw' AS table_name, account_id FROM accounts_raw
        UNION ALL SELECT 'bronze', 'transactions_raw', account_id FROM transactions_raw
        UNION ALL SELECT 'silver', 'accounts', account_id FROM silver_accounts
        UNION ALL SELECT 'silver', 'transactions', account_id FROM silver_transactions
        UNION ALL SELECT 'gold', 'monthly_transaction_summary', account_id
            FROM monthly_transaction_summary
        UNION ALL SELECT 'gold', 'fraud_alerts', account_id FROM fraud_alerts
        UNION ALL SELECT 'governance', 'dq_results', NULL FROM dq_results
    )
),
seen AS (
    SELECT *, layer IN ('silver', 'gold') AND (
        customer_id IN (SELECT customer_id FROM erased_accounts)
        OR account_id IN (SELECT account_id FROM erased_accounts)) IS TRUE AS is_purged
    FROM (
        FROM unmasked
        UNION ALL BY NAME SELECT 'gold' AS layer, 'customer_360' AS table_name, * FROM governance_apply
    )
),
views AS (
    SELECT unnest(['data_engineers', 'compliance_officers', 'fraud_investigators', 'analysts'][:readers])
        AS role, layer, table_name
    FROM (VALUES
        ('bronze', 'customers_raw', 1), ('bronze', 'accounts_raw', 1),
        ('bronze', 'transactions_raw', 1), ('governance', 'dq_results', 1),
        ('silver', 'customers', 2), ('silver', 'accounts', 2), ('silver', 'transactions', 2),
        ('gold', 'fraud_alerts', 3), ('gold', 'customer_360', 4),
        ('gold', 'monthly_transaction_summary', 4)
    ) AS tables (layer, table_name, readers)
)
SELECT
    views.*,
    count(seen.layer) AS row_count,
    if(views.table_name LIKE 'customer%', count(DISTINCT ssn), NULL) AS ssn_count,
    if(views.table_name LIKE 'customer%', count(DISTINCT email), NULL) AS email_count,
    if(views.table_name LIKE 'customer%', count(DISTINCT phone), NULL) AS phone_count,
    count(*) FILTER (NOT is_purged) AS rows_after_purge
FROM views
LEFT JOIN seen ON seen.table_name = views.table_name AND coalesce(seen.role, views.role) = views.role
GROUP BY views.role, views.layer, views.table_name
