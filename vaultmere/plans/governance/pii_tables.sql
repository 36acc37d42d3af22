SELECT DISTINCT catalog_name || '.' || schema_name || '.' || table_name AS table_full_name
FROM catalog_tags
WHERE tag_name = 'pii_category' AND table_full_name || column_name IS NOT NULL
