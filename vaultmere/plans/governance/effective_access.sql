SELECT
    grantee,
    existing.*,
    privilege,
    CASE
        WHEN count(table_schema || grants.table_name) > 0 THEN 'table'
        WHEN count(table_schema) > 0 THEN 'schema'
        ELSE 'catalog'
    END AS granted_on,
    count(*) AS grant_count
FROM (SELECT DISTINCT catalog_name, schema_name, table_name FROM catalog_columns) AS existing
JOIN catalog_grants AS grants ON table_catalog = catalog_name AND (
    table_schema IS NULL
    OR table_schema = schema_name AND coalesce(grants.table_name = existing.table_name, true)
)
JOIN (VALUES ('SELECT'), ('MODIFY')) AS kinds (privilege)
    ON privilege_type IN (privilege, 'ALL PRIVILEGES')
GROUP BY ALL
