SELECT *
FROM catalog_tags
WHERE catalog_name = 'corebank' AND column_name IS NOT NULL
ORDER BY table_name NULLS FIRST, column_name
