SELECT
    catalog_name, schema_name, table_name, column_name,
    count(*) FILTER (tag_name = 'pii_category' AND tag_value != '') = 0 AS lacks_category,
    count(*) FILTER (tag_name = 'sensitivity' AND tag_value != '') = 0 AS lacks_sensitivity,
    count(mask_name) = 0 AS lacks_mask
FROM catalog_columns
LEFT JOIN catalog_tags USING (catalog_name, schema_name, table_name, column_name)
GROUP BY catalog_name, schema_name, table_name, column_name
HAVING
    (lower(column_name) IN ('ssn', 'email', 'phone', 'dob') OR bool_or(tag_name = 'pii_category'))
    AND (lacks_category OR lacks_sensitivity OR lacks_mask)
