SELECT * EXCLUDE (table_catalog)
FROM catalog_grants
WHERE table_catalog = 'corebank'
ORDER BY table_schema NULLS FIRST, table_name NULLS FIRST, grantee
