-- uses: group_membership_closure
WITH tables AS (SELECT DISTINCT catalog_name, schema_name, table_name AS name FROM catalog_columns),
judged AS (
    SELECT
        *,
        grantee NOT IN (SELECT unnest([user_email, group_name]) FROM group_membership_closure)
            AS lacks_holder,
        NOT EXISTS (
            FROM tables
            WHERE catalog_name = table_catalog AND (
                table_schema IS NULL
                OR table_schema = schema_name AND coalesce(table_name = name, true)
            )
        ) AS lacks_object
    FROM catalog_grants
)
SELECT * FROM judged WHERE lacks_holder OR lacks_object
