WITH policy (schema_name, table_name, column_name, tag_name, wanted) AS (
    SELECT
        schema_name, table_name, column_name,
        unnest(['pii_category', 'sensitivity']),
        unnest([lower(column_name), if(lower(column_name) = 'ssn', 'restricted', 'confidential')])
    FROM catalog_columns
    WHERE catalog_name = 'corebank' AND lower(column_name) IN ('ssn', 'email', 'phone', 'dob')
    UNION ALL VALUES
        (NULL, NULL, NULL, 'domain', 'banking'),
        ('silver', NULL, NULL, 'layer', 'silver'),
        ('silver', NULL, NULL, 'contains_pii', 'true'),
        ('gold', NULL, NULL, 'layer', 'gold'),
        ('governance', NULL, NULL, 'purpose', 'governance_utilities'),
        ('gold', 'fraud_alerts', NULL, 'data_product', 'fraud_alerts'),
        ('gold', 'fraud_alerts', NULL, 'sensitivity', 'restricted')
)
SELECT
    catalog_name, schema_name, table_name, column_name, tag_name,
    coalesce(max(wanted), max(tag_value)) AS tag_value,
    CASE
        WHEN count(wanted) = count(*) THEN 'inserted'
        WHEN max(wanted) IS NULL OR max(wanted) = max(tag_value) THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM (FROM catalog_tags UNION ALL BY NAME SELECT 'corebank' AS catalog_name, * FROM policy)
GROUP BY ALL
