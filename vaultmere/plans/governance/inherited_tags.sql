SELECT
    c.catalog_name, c.schema_name, c.table_name, c.column_name, tag_name, tag_value,
    CASE
        WHEN coalesce(t.schema_name, t.table_name, t.column_name) IS NULL THEN 'catalog'
        WHEN t.schema_name IS DISTINCT FROM c.schema_name THEN NULL
        WHEN coalesce(t.table_name, t.column_name) IS NULL THEN 'schema'
        WHEN t.table_name IS DISTINCT FROM c.table_name THEN NULL
        WHEN t.column_name IS NULL THEN 'table'
        WHEN t.column_name = c.column_name THEN 'column'
    END AS set_on
FROM catalog_columns AS c
JOIN catalog_tags AS t USING (catalog_name)
WHERE set_on IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY c.catalog_name, c.schema_name, c.table_name, c.column_name, tag_name
    ORDER BY list_position(['column', 'table', 'schema', 'catalog'], set_on)
) = 1
