-- uses: raw_columns, raw_cells
WITH counts AS (
    SELECT
        table_name,
        column_name,
        count(cell) AS value_count,
        count(*) FILTER (regexp_matches(cell, '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}'))
            AS email,
        count(*) FILTER (regexp_matches(cell, '\+1-\d{3}-\d{3}-\d{4}')) AS phone,
        count(*) FILTER (regexp_matches(cell, '(^|\D)(\d{9}|\d{3}-\d{2}-\d{4})(\D|$)')) AS ssn
    FROM raw_columns
    LEFT JOIN raw_cells USING (table_name, column_name)
    WHERE is_text
    GROUP BY ALL
)
SELECT table_name, column_name, kind, value_count, match_count, EXISTS (
    FROM catalog_tags AS tag
    WHERE catalog_name = 'corebank' AND schema_name = 'silver' AND tag_name = 'pii_category'
        AND tag.table_name || '_raw' = found.table_name AND tag.column_name = found.column_name
) AS is_tagged
FROM (UNPIVOT counts ON email, phone, ssn INTO NAME kind VALUE match_count) AS found
