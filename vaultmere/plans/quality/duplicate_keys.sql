-- uses: raw_columns
WITH records (table_name, key_value, record) AS (
    SELECT 'customers_raw', customer_id, to_json(customers_raw) FROM customers_raw
    UNION ALL SELECT 'accounts_raw', account_id, to_json(accounts_raw) FROM accounts_raw
    UNION ALL
    SELECT 'transactions_raw', transaction_id, to_json(transactions_raw) FROM transactions_raw
),
per_column AS (
    SELECT
        table_name, key_value, column_name, ordinal_position,
        count(*) AS row_count,
        count(DISTINCT record) AS version_count,
        count(DISTINCT [record ->> column_name]) > 1 AS differs
    FROM records
    JOIN raw_columns USING (table_name)
    WHERE key_value IS NOT NULL
    GROUP BY ALL
)
SELECT
    table_name, key_value, row_count, version_count,
    coalesce(string_agg(column_name, ',' ORDER BY ordinal_position) FILTER (differs), '')
        AS differing_columns
FROM per_column
WHERE row_count > 1
GROUP BY ALL
