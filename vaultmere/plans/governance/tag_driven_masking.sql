-- uses: silver_customers
WITH cells AS (
    FROM (SELECT customer_id, COLUMNS(* EXCLUDE customer_id)::VARCHAR FROM silver_customers)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE customer_id)))
),
tagged AS (
    FROM catalog_tags
    WHERE catalog_name = 'corebank' AND schema_name = 'silver' AND table_name = 'customers'
        AND tag_name = 'pii_category'
),
customers AS (
    SELECT customer_id, map(list(column_name), list(CASE
        WHEN tag_name IS NULL THEN cell
        WHEN column_name IN ('dob', 'created_at') THEN NULL
        WHEN lower(tag_value) = 'ssn' THEN 'XXX-XX-' || right(cell, 4)
        WHEN lower(tag_value) = 'phone' THEN 'XXX-XXX-' || right(cell, 4)
        WHEN lower(tag_value) = 'email' THEN '***@' || string_split(cell, '@')[2]
    END)) AS shown
    FROM cells
    LEFT JOIN tagged USING (column_name)
    GROUP BY ALL
)
SELECT
    customer_id,
    shown['first_name'] AS first_name,
    shown['last_name'] AS last_name,
    shown['email'] AS email,
    shown['phone'] AS phone,
    shown['ssn'] AS ssn,
    shown['dob']::DATE AS dob,
    shown['address'] AS address,
    shown['city'] AS city,
    shown['state'] AS state,
    shown['zip'] AS zip,
    shown['country'] AS country,
    shown['risk_segment'] AS risk_segment,
    shown['created_at']::TIMESTAMPTZ AS created_at
FROM customers
